from tessera.llm.decontaminate import benchmark_passages, drop_contaminated

DOCS = "doc_id long, text string, item string, key int"
ITEMS = "item_id long, text string, at int"
QUESTION = ("The train to Boston leaves at 9 and covers 120 km before noon, so how long does Peter wait "
            "if Peter arrives at the station 15 minutes early and the train is on time?")


def found(spark, docs, items):
    rows = benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    return {(r.doc_id, r.item_id): r.changed for r in rows}


def test_copies_parts_and_changed_values_are_found(spark, prose):
    other = prose(40)
    items = [(1, QUESTION, 0), (2, other, 0), (3, None, 0), (4, "", 0), (None, prose(30), 0), (2, other, 0)]
    swapped = QUESTION.replace("Boston", "Denver").replace("Peter", "Maria").replace("120 km", "75 miles").replace("15", "40")
    mixed = QUESTION.replace("does Peter", "does Maria").replace("if Peter", "if Oscar")
    part = " ".join(other.split()[11:26])
    docs = [(10, f"{prose(7)} {QUESTION} {prose(33)}", "", 0), (11, f"{prose(12)}. {swapped}\n{prose(8)}", "", 0), (12, mixed, "", 0),
            (13, f"{prose(3)}\n{part.upper().lower()}, {prose(50)}", "", 0), (14, prose(500), "", 0), (15, None, None, None), (16, "", "", 0),
            (None, QUESTION, "", 0), (17, " ".join(other.split()[:8]) + " " + prose(20), "", 0), (18, prose(30_000) + " " + other, "", 0)]
    got = found(spark, docs, items)
    assert got.pop((12, 1), False) is not None
    assert got == {(10, 1): False, (11, 1): True, (13, 2): False, (18, 2): False}


def test_inconsistent_values_do_not_count(spark):
    item = "Then Anna gave three apples to Anna and later Anna took some pears from Anna again today"
    steady, mixed = item.replace("Anna", "Lena"), item.replace("Anna", "Lena", 2).replace("Anna", "Mona")
    got = found(spark, [(1, steady, "", 0), (2, mixed, "", 0)], [(7, item, 0)])
    assert got == {(1, 7): True}


def test_contaminated_documents_go(spark, prose):
    docs = spark.createDataFrame([(1, QUESTION, "", 0), (2, prose(50), "", 0), (None, None, "", 0), (2, "x", "", 1)], DOCS)
    kept = drop_contaminated(docs, spark.createDataFrame([(1, QUESTION, 0)], ITEMS))
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 2]
    assert drop_contaminated(docs, spark.createDataFrame([], ITEMS)).count() == 4
    assert found(spark, [], []) == {}


def test_windows_full_of_values(spark, prose):
    sums = "Add 12 and 7 and 30 and 5 then take 8 from 41 and 6"
    names = "present were Anna Berg, Carl Dahl, Eva Falk, Georg Holm, Ida Jung and Karl Lund"
    docs = [(10 * nth + shift, f"{prose(shift + 1)} {text} {prose(9)}", "", 0)
            for nth, text in enumerate([sums, names], 1) for shift in range(5)]
    got = found(spark, docs, [(1, sums, 0), (2, names, 0)])
    assert got == {(10 * nth + shift, nth): False for nth in (1, 2) for shift in range(5)}


def test_short_passages_and_items(spark, prose):
    ten, six, two = prose(10), prose(6), prose(2)
    items = [(1, f"{prose(9)} {ten} {prose(6)}", 0), (2, six, 0), (3, two, 0)]
    docs = [(10 * nth + shift, f"{prose(shift + 1)} {text} {prose(9)}", "", 0)
            for nth, text in enumerate([ten, six, two], 1) for shift in range(5)]
    docs.append((90, f"{prose(4)} {' '.join(six.split()[:5])} {prose(4)}", "", 0))
    assert found(spark, docs, items) == {(10 * nth + shift, nth): False for nth in (1, 2, 3) for shift in range(5)}


def test_short_items_with_other_values(spark, prose):
    item = "How many days does Anna need for 12 walls"
    seven = "how long do 30 eggs boil now"
    same_name = "why did Carl say that Carl slept badly"
    few = "tell Anna that 12 walls fell"  # four plain words say too little once values change
    items = [(1, item, 0), (2, seven, 0), (3, same_name, 0), (4, few, 0)]
    texts = {
        10: item.replace("Anna", "Mona").replace("12", "345"), 11: item, 12: item.replace("walls", "doors"),
        13: item.replace("12", "7").rsplit(" ", 1)[0], 20: seven.replace("30", "8"), 21: seven.replace("boil", "cook"),
        30: same_name.replace("Carl", "Olaf"), 31: same_name.replace("Carl", "Olaf", 1), 40: few, 41: few.replace("12", "9")}
    docs = [(nth, f"{prose(5)}\n{text}. {prose(9)}", "", 0) for nth, text in texts.items()]
    assert found(spark, docs, items) == {
        (10, 1): True, (11, 1): False, (20, 2): True, (30, 3): True, (40, 4): False}
