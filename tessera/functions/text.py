"""Text normalization for matching keys, titles, names and codes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import col

NOT_ALNUM = r"[^\p{L}\p{N}]+"


def _strip_marks(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(texts: pd.Series) -> pd.Series:
    """Unicode NFKD with combining marks removed (Arrow-batched)."""
    return texts.map(_strip_marks, na_action="ignore")


def name_key(name) -> Column:
    """Match key: no accents, lower case, non-alphanumeric runs as one blank, trimmed."""
    lowered = F.lower(strip_accents(col(name)))
    return F.trim(F.regexp_replace(lowered, NOT_ALNUM, " "))


def sorted_key(key) -> Column:
    """Blank-separated tokens of a match key, sorted in code-point order."""
    key = col(key)
    tokens = F.filter(F.split(key, " "), lambda t: t != F.lit(""))
    return F.when(key.isNotNull(), F.array_join(F.array_sort(tokens), " "))


def collapse_blanks(text) -> Column:
    return F.trim(F.regexp_replace(col(text), r"\s+", " "))


# Trailing volume markers of a normalized title: ' tome N', ' t N', ' tN', ' N'.
VOLUME_PATTERN = r"^(.*?) (?:tome |t ?)?([0-9]+)$"


def title_work(key) -> Column:
    key = col(key)
    work = F.regexp_extract(key, VOLUME_PATTERN, 1)
    return F.when(key.rlike(VOLUME_PATTERN), F.rtrim(work)).otherwise(F.rtrim(key))


def title_volume(key) -> Column:
    key = col(key)
    number = F.regexp_extract(key, VOLUME_PATTERN, 2)
    return F.when(key.rlike(VOLUME_PATTERN), number.try_cast("int"))


def clean_person_name(raw) -> Column:
    """Standardize an author or performer name.

    Bracketed parts go (an unclosed bracket removes to the end), only the
    first of several people separated by ';' or ' & ' is kept, a single
    'Last, First' becomes 'First Last', blanks collapse and edge punctuation
    is trimmed. Accents are kept. Empty results are null.
    """
    text = F.regexp_replace(col(raw), r"\([^)]*\)|\[[^\]]*\]", " ")
    text = F.regexp_replace(text, r"[(\[].*$", "")
    text = F.regexp_replace(text, r"(;| & ).*$", "")
    one_comma = F.size(F.split(text, ",")) == 2
    text = F.when(
        one_comma,
        F.concat_ws(" ", F.trim(F.split(text, ",")[1]), F.trim(F.split(text, ",")[0])),
    ).otherwise(text)
    text = collapse_blanks(text)
    text = F.regexp_replace(text, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    return F.nullif(text, F.lit(""))


def clean_code(ean) -> Column:
    """Product code with letters, blanks and hyphens removed; kept if 10 or 13 digits."""
    digits = F.regexp_replace(col(ean), r"[\p{L}\s-]", "")
    return F.when(digits.rlike(r"^([0-9]{10}|[0-9]{13})$"), digits)


def is_isbn(code) -> Column:
    code = col(code)
    return F.coalesce(
        (F.length(code) == 10) | ((F.length(code) == 13) & code.rlike("^97[89]")),
        F.lit(False),
    )


# Public ids: RFC 4648 base32 of the big-endian bytes of an integer id, without
# padding or leading zero bytes, with 'O' written '8' and 'I' written '9'.
RFC4648_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def public_id(value: str) -> Column:
    """Encode a positive bigint column (by name) as its public text id.

    The id has ``8 * bytes`` significant bits, padded with zero bits to a
    multiple of 5; digit ``i`` is the 5-bit group starting at bit ``5 * i``
    from the top. Pure long arithmetic inside one SQL expression.
    """
    v = f"cast(`{value}` as bigint)"
    bits = f"(8 * cast(ceil(length(bin({v})) / 8) as int))"
    chars = f"cast(ceil({bits} / 5) as int)"
    pad = f"({chars} * 5 - {bits})"
    shift = f"(5 * ({chars} - 1 - i) - {pad})"
    digit = f"cast(if({shift} >= 0, ({v} >> {shift}) & 31, ({v} << (0 - {shift})) & 31) as int)"
    encoded = (
        f"array_join(transform(sequence(0, {chars} - 1), "
        f"i -> substr('{RFC4648_DIGITS}', {digit} + 1, 1)), '')"
    )
    return F.expr(f"if({v} > 0, translate({encoded}, 'OI', '89'), null)")


def decode_public_id(text: str) -> Column:
    """Inverse of ``public_id`` for a text column (by name)."""
    t = f"translate(upper(`{text}`), '89', 'OI')"
    chars = f"length({t})"
    pad = f"({chars} * 5 - cast(floor({chars} * 5 / 8) as int) * 8)"
    digit = f"cast(instr('{RFC4648_DIGITS}', substr({t}, i, 1)) - 1 as bigint)"
    folded = (
        f"aggregate(sequence(1, {chars}), cast(0 as bigint), (acc, i) -> "
        f"if(i < {chars}, (acc << 5) | {digit}, (acc << (5 - {pad})) | ({digit} >> {pad})))"
    )
    return F.expr(f"if({chars} > 0, {folded}, null)")


def jaro_winkler_score(a: str | None, b: str | None, prefix_scale: float = 0.1) -> float | None:
    """Jaro-Winkler similarity of two strings in [0, 1] (null if either is null)."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    used = [False] * lb
    matched_a = []
    for i, ch in enumerate(a):
        for j in range(max(0, i - window), min(lb, i + window + 1)):
            if not used[j] and b[j] == ch:
                used[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(lb) if used[j]]
    transpositions = sum(x != y for x, y in zip(matched_a, matched_b)) / 2
    jaro = (m / la + m / lb + (m - transpositions) / m) / 3
    prefix = 0
    for x, y in zip(a[:4], b[:4]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * prefix_scale * (1 - jaro)


@F.pandas_udf(T.DoubleType())
def jaro_winkler(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaro-Winkler similarity of two string columns (Arrow-batched)."""
    return pd.Series([jaro_winkler_score(x, y) for x, y in zip(a, b)], dtype="float64")


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over the shorter string.

    Each character of the longer string updates one integer whose bits stand
    for positions of the shorter string, so whole texts cost
    len(a) × len(b) / 64 machine steps instead of a Python-level table.
    """
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - v.bit_count()


def indel_ratio(a: str | None, b: str | None) -> float | None:
    """Similarity 0-100 from the insert/delete distance: 200 × LCS / (|a| + |b|)."""
    if a is None or b is None:
        return None
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def partial_ratio(a: str | None, b: str | None) -> float | None:
    """Best ``indel_ratio`` of the shorter string against any same-length
    window of the longer one, windows cut by either end included."""
    if a is None or b is None:
        return None
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    m, n = len(short), len(long_)
    if m == 0:
        return 0.0
    windows = [long_[i:i + m] for i in range(n - m + 1)]
    windows += [long_[:k] for k in range(1, m)] + [long_[n - k:] for k in range(1, m)]
    best = 0.0
    for window in windows:
        best = max(best, indel_ratio(short, window))
        if best >= 100.0:
            break
    return best
