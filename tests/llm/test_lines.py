from tessera.llm.lines import drop_repeated_lines, repeated_lines

SCHEMA = "doc_id long, text string, repeated string, compared int, doc long"


def shingles(line):
    """Eight characters from each word's start, and from each place with six letters before it."""
    line, found = line.strip(" ").lower(), set()
    for i in range(len(line)):
        starts_word = i == 0 or line[i - 1].isspace() or ord(line[i - 1]) > 0x24F
        if not line[i].isspace() and (starts_word or (i >= 6 and not any(c.isspace() for c in line[i - 6:i]))):
            found.add(line[i:i + 8])
    return found


def brute_force(rows, similarity=0.8):
    """{id: places of lines that go}, by comparing all pairs of lines."""
    lines = [(i, place, shingles(line)) for i, text, *_ in rows if i is not None and text
             for place, line in enumerate(text.split("\n")) if line.strip()]
    group = list(range(len(lines)))

    def root(a):
        while group[a] != a:
            a = group[a]
        return a

    for a in range(len(lines)):
        for b in range(a):
            common = len(lines[a][2] & lines[b][2])
            if common >= similarity * (len(lines[a][2]) + len(lines[b][2]) - common):
                group[root(a)] = root(b)
    first, gone = {}, {}
    for a in sorted(range(len(lines)), key=lambda a: lines[a][:2]):
        if first.setdefault(root(a), lines[a][:2]) != lines[a][:2]:
            gone.setdefault(lines[a][0], set()).add(lines[a][1])
    return {i: sorted(places) for i, places in gone.items()}


def corpus(prose):
    notice = prose(30)
    rows = []
    for i in range(60):
        lines = [prose(prose.rng.randint(1, 40)) for _ in range(4)]
        if i % 3 == 0:
            words = notice.split()
            words[prose.rng.randrange(30)] = prose(1)
            lines.insert(prose.rng.randrange(5), " ".join(words))
        if i % 7 == 0:
            lines += [" " + lines[0].upper() + " ", ""]
        rows.append((i, "\n".join(lines), "x", i, i))
    rows += [(100, rows[4][1], "", 0, 0), (101, None, None, None, None), (102, "", "", 0, 0), (103, "short\nshort\nshort", "", 0, 0),
             (None, rows[4][1], "", 0, 0), (104, "\n".join(["漢字仮名交じり文の行がここにあります。" * 2] * 2), "", 0, 0), (105, prose(20_000), "", 0, 0), rows[5]]
    return rows


def test_matches_all_pairs_comparison(spark, prose):
    rows = corpus(prose)
    got = {r.doc_id: r.repeated for r in repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_documents_lose_repeated_lines_only(spark, prose):
    rows = corpus(prose)
    gone = brute_force(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    want = [(i, text if i not in gone else "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone[i]))
            for i, text, *_ in rows if i != 100]  # a whole copy of an earlier document
    assert got == sorted(want, key=str)
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_lines_count(spark, prose):
    common = prose(30)
    rows = [(1, f"{common}\nfirst words", "", 0, 0), (2, f"{common}\nown words", "", 0, 0), (3, f"{common}\n \nFirst words", "", 0, 0),
            (4, "first words\n\nlast", "", 0, 0), (5, " \n", "", 0, 0)]
    kept = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {1: rows[0][1], 2: "own words", 4: "\nlast", 5: " \n"}


def test_near_copies_among_lines_of_one_template(spark, prose):
    template, rows = prose(24).split(), []
    for _ in range(180):
        line = template[:17] + prose(7).split()
        rows += [" ".join(line), " ".join([*line[:-1], prose(1)])]
    rows = [(i, text, "", 0, 0) for i, text in enumerate(rows)]
    got = {r.doc_id: r.repeated for r in repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute_force(rows)
    assert len(want) > 100 and len(want.keys() - got.keys()) <= 0.02 * len(want) and got.items() <= want.items()


def test_addresses_and_code_are_told_apart(spark):
    # Made up for the test.
    lines = ["https://example.org/news/2024/markets-open-higher", "https://example.org/shop/cart?item=48213&size=m",
             "https://example.org/u/4f9d2c", "        self.assertEqual(total, 12)", "        self.assertTrue(user.is_active)",
             "        self.assertIn('name', row)", "page 12", "page 13", "Chapter one", "chapter two",
             f"https://example.org/{'/'.join(map(str, range(40)))}/a"]
    rows = [(n, line, "", 0, 0) for n, line in enumerate([*lines, f"{lines[-1][:-1]}b"])]
    kept = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert brute_force(rows) == {len(lines): [0]} and {r.doc_id: r.text for r in kept} == dict(enumerate(lines))
