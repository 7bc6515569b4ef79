"""Secrets in texts, found with built-in column functions only.

Three patterns find assigned passwords, access keys and long hexadecimal
strings.  Further candidates are long mixed strings whose characters look
random: a window slides over the string, and its Shannon entropy is kept up to
date from the counts of the one character that enters and the one that leaves.
A long string is handled in overlapping stretches, so time and memory grow with its
length alone.
The limit depends on the characters used, as 16 digits can't reach the entropy
of 64.  Placeholders on an allow-list are not reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import whole_text

# Kind, pattern, group whose length counts, least length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"([0-9a-f]+)", 1, 24),
)
CANDIDATE = (r"((?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])"
             r"[A-Za-z0-9+/_=-]{20,})")
# Words of placeholders in any case, and plain lower-case names.
ALLOWED = (r"(?i:example|placeholder|changeme|your[_-]|x{6}|0123456789|abcdefgh)"
           r"|^(?!.*[_/-]{2})[a-z][a-z_/-]*+(?<=[a-z])[0-9]{0,4}$")
WINDOW = 20
STRETCH = 4000        # characters of a string whose windows are looked at in one go
# Counts of characters from '+' to 'z', each in 5 bits, 12 to a number.
FIRST_CODE, COUNT_BITS, PACKED, NUMBERS = ord("+"), 5, 12, 7
# Least entropy in bits of a window, by the class of characters in the string.
LIMITS = (("^[0-9a-fA-F]+$", 2.9), ("^[0-9A-Z]+$", 3.4), ("", 3.7))

FOUND = "array<struct<start:int,kind_no:int,kind:string,end:int,value:string>>"


def _matches(text: Column, kind_no: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches of ``pattern`` (its group 1 is the whole span).

    Each step extracts the gap before a match together with the match, so the
    lengths add up to the positions in code points.
    """
    stretch = r"(?s)\G.*?" + pattern
    pieces = F.regexp_extract_all(text, F.lit(stretch), F.lit(0))

    def add(state: Column, piece: Column) -> Column:
        end = state["end"] + F.length(piece)
        span = F.regexp_extract(piece, stretch, 1)
        fits = F.length(F.regexp_extract(piece, stretch, group)) >= least
        found = F.struct((end - F.length(span)).alias("start"), F.lit(kind_no).alias("kind_no"),
                         F.lit(kind).alias("kind"), end.alias("end"), span.alias("value"))
        return F.struct(end.alias("end"), F.when(fits, F.array_append(state["found"], found))
                        .otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast(FOUND).alias("found"))
    return F.aggregate(pieces, start, add, lambda state: state["found"])


def greatest_entropy(value: Column) -> Column:
    """Greatest Shannon entropy, in bits, of the windows of ``value``, which has
    characters of ``CANDIDATE`` alone and fills a window at least.

    With ``s`` the sum of c * log2(c) over the counts c of a full window, the
    entropy is log2(window) - s / window; a step changes two of the counts.
    """
    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def count(counts: Column, code: Column) -> Column:
        held = F.get(counts, (code / PACKED).cast("int"))
        return F.call_function("shiftright", held, code % PACKED * COUNT_BITS).bitwiseAND((1 << COUNT_BITS) - 1)

    def add(counts: Column, code: Column, n: int) -> Column:
        one = F.call_function("shiftleft", F.lit(n).cast("long"), code % PACKED * COUNT_BITS)
        return F.transform(counts, lambda x, i: F.when(i == (code / PACKED).cast("int"), x + one).otherwise(x))

    def slide(state: Column, step: Column) -> Column:
        # The last character of the window before leaves it when it is full.
        enters, leaves = step["enters"], step["leaves"]
        less = F.when(leaves.isNotNull(), count(state["counts"], leaves)).otherwise(0)
        left = F.when(leaves.isNotNull(), add(state["counts"], leaves, -1)).otherwise(state["counts"])
        more = count(state["counts"], enters) - F.when(enters == leaves, 1).otherwise(0)
        s = state["s"] - term(less) + term(less - 1) + term(more + 1) - term(more)
        seen = state["seen"] + 1
        return F.struct(s.alias("s"), F.when(seen >= WINDOW, F.least(state["least"], s)).otherwise(state["least"]).alias("least"),
                        seen.alias("seen"), add(left, enters, 1).alias("counts"))

    def least(stretch: Column) -> Column:
        codes = F.transform(F.split(stretch, ""), lambda c: F.ascii(c) - FIRST_CODE)
        before = F.concat(F.array_repeat(F.lit(None).cast("int"), WINDOW), codes)
        steps = F.filter(F.zip_with(codes, before, lambda x, y: F.struct(x.alias("enters"), y.alias("leaves"))),
                         lambda x: x["enters"].isNotNull())
        start = F.struct(F.lit(0.0).alias("s"), F.lit(float("inf")).alias("least"), F.lit(0).alias("seen"),
                         F.array_repeat(F.lit(0).cast("long"), NUMBERS).alias("counts"))
        return F.aggregate(steps, start, slide, lambda state: state["least"])

    # Each stretch reaches into the next one by all but one character of a window.
    stretches = F.regexp_extract_all(value, F.lit(f"(?=(.{{1,{STRETCH + WINDOW - 1}}})).{{1,{STRETCH}}}"), F.lit(1))
    return math.log2(WINDOW) - F.array_min(F.transform(stretches, least)) / WINDOW


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added) for every document.

    ``base`` holds the spans that the patterns find, ordered by start and
    kind; ``added`` those that entropy adds where no base span lies.  A span
    is (start, kind_no, kind, end, value) in code points, end exclusive.
    Missing and empty texts have none; repeated rows are scanned each.
    """
    text = F.col("text")
    base = [_matches(text, i, *p) for i, p in enumerate(PATTERNS)]
    base[1] = F.when(text.contains("AKIA"), base[1]).otherwise(F.array().cast(FOUND))
    found = (docs.select("doc_id", whole_text().alias("text"))
             .select("doc_id", F.array_sort(F.concat(*base)).alias("base"),
                     _matches(text, len(PATTERNS), "entropy", CANDIDATE, 1, WINDOW).alias("mixed")))

    def random(x: Column) -> Column:
        value = x["value"]
        least = F.coalesce(*(F.when(value.rlike(p), F.lit(v)) for p, v in LIMITS))
        apart = ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
        return F.when(~apart | value.rlike(ALLOWED), False).otherwise(greatest_entropy(value) >= least)

    return found.select("doc_id", "base", F.filter("mixed", random).alias("added"))


def secret_digest(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts by
    pattern, a checksum of the patterns' spans, and all spans as
    ``kind:start:end`` joined by commas."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        "doc_id", *(counted(kind) for kind, *_ in PATTERNS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
