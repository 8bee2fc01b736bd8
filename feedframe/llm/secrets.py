"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Known forms are found by pattern.  Other runs of token characters are judged by three
tests, each with the null hypothesis that the run is an ordinary name or number:

* alphabet uniformity: the chi-squared statistic is a linear function of the number of
  pairs of equal characters, and ordinary runs have more such pairs than random ones;
* runs: ordinary runs change less often between capitals, small letters and digits;
* serial dependence: neighbouring letters of ordinary runs are mostly pairs usual in words.

What is ordinary depends on the encoding that a run seems to have.  The tests are
combined by Fisher's method with Brown's correction for their dependence, so a test that
says little about some alphabet does not hide what the others find.  Lists of characters
in order, such as alphabets, are no secrets.  False discoveries are controlled over all
texts together, in bands of length, since long runs give more evidence than short ones.

Everything is built from column functions, so the texts never leave Spark.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.texts import read
from feedframe.session import stored

#: Characters of tokens.
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
#: Kinds of known secrets: the pattern, the group whose length counts, and the least length.
#: Looking at the first letter alone passes over most places before any word is tried.
KNOWN = {
    "assign": (
        r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Runs that the tests look at.  Java finds listed characters in a table, but tries ranges in turn.
TOKEN = f"[{_ALPHABET}]{{20,}}"
#: Expected share of false discoveries among strings found by the tests.
FALSE_SHARE = 0.01
#: For each encoding: the characters it may have, then for ordinary runs the chance that two
#: characters are equal, that neighbours are of different classes, and that two neighbouring
#: letters are a usual pair.
ENCODINGS = {
    "hex": (r"^[0-9a-fA-F]+$", 0.12, 0.20, 0.45),
    "one case": (r"^([A-Z0-9]+|[a-z0-9]+)=*$", 0.065, 0.10, 0.60),
    "base64": (r"^.*$", 0.06, 0.25, 0.60),
}
#: Letter pairs that make up four fifths of those in words and names.
USUAL_PAIRS = (
    "a[bcdgilmnprstu]|b[ael]|c[aehiklort]|d[aeio]|e[acdefilmnprstx]|f[aio]|"
    "g[e]|h[aeiot]|i[acdeglmnorst]|k[ei]|l[aeiloty]|m[aeiop]|"
    "n[acdeginost]|o[cdflmnprstu]|p[aelorty]|q[u]|r[aeikorst]|s[cehikopstu]|"
    "t[aehiorsty]|u[eilmnprst]|v[aei]|w[hi]|x[t]|y[p]"
)
#: Variance of the three tests' sum as a multiple of what independent tests would have.
DEPENDENCE = 1.5
#: Evidence is counted in tenths of a power of ten up to this many.
_MOST = 3000


def _stretches(values: Column) -> Column:
    """An array with one value or more, cut into about as many arrays as each of them has values."""
    width = F.ceil(F.sqrt(F.size(values))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.size(values), width), lambda at: F.slice(values, at, width))


def _running_totals(numbers: Column) -> Column:
    """For each number the sum of it and all before it.

    Appending to an array copies it, so totals are built within stretches, and then moved
    on by the sum of the stretches before.
    """

    def totals(some: Column) -> Column:
        return F.aggregate(
            some,
            F.array(F.lit(0).cast("long")),
            lambda done, x: F.array_append(done, F.element_at(done, -1) + x),
        )

    def joined(stretches: Column) -> Column:
        ends = F.transform(stretches, lambda own: F.element_at(own, -1))
        moved = lambda both: F.transform(
            F.slice(both["own"], F.lit(2), F.size(both["own"]) - 1), lambda x: x + both["before"]
        )
        before = F.slice(totals(ends), F.lit(1), F.size(ends))
        return F.flatten(F.transform(F.arrays_zip(stretches.alias("own"), before.alias("before")), moved))

    return _once(F.transform(_stretches(numbers), totals), joined)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches that do not overlap, as structs of start, end (exclusive) and match.

    Positions count characters from 0.  The text between the matches gives their places,
    so only texts that have matches are split at them.
    """

    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(
            F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match)
        )
        span = lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")
        )
        return F.when(F.size(found) > 0, F.zip_with(_once(steps, _running_totals), found, span)).otherwise(none)

    none = F.array().cast("array<struct<start: long, end: long, match: string>>")
    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def known_secrets(text: Column, kind: str) -> Column:
    """Matches of a known kind that are long enough."""
    pattern, group, least = KNOWN[kind]
    if not group:
        # Matches are whole runs of characters, so asking for the length at once finds the same.
        fixed = 4 if kind == "access" else 0
        return matches(text, f"{pattern[:-1]}{{{least - fixed},}}")
    found = matches(text, pattern)
    return F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least)


def _known_in_runs(runs: Column, kind: str) -> Column:
    """Matches of a known kind that only has token characters, so that each lies within a run."""

    def placed(run: Column) -> Column:
        moved = lambda m: F.struct(
            (run["start"] + m["start"]).alias("start"), (run["start"] + m["end"]).alias("end"), m["match"].alias("match")
        )
        return F.transform(known_secrets(run["match"], kind), moved)

    return F.flatten(F.transform(runs, placed))


def _apart(share: Column, usual: Column) -> Column:
    """Relative entropy of two shares."""
    return share * F.log(share / usual) + (1 - share) * F.log((1 - share) / (1 - usual))


def _correlation(run: Column) -> Column:
    """Correlation of the codes of neighbouring characters, without its sign."""
    total = lambda numbers, start, term: F.aggregate(numbers, F.lit(start), lambda done, x: done + term(x))

    def centred(codes: Column) -> Column:
        mean = total(codes, 0.0, lambda c: c) / F.length(run).cast("double")
        return _once(mean, lambda mean: F.transform(codes, lambda c: c - mean))

    def correlation(codes: Column) -> Column:
        following = F.slice(codes, F.lit(2), F.size(codes))
        lagged = F.zip_with(codes, following, lambda a, b: a * F.coalesce(b, F.lit(0.0)))
        return F.abs(total(lagged, 0.0, lambda x: x) / total(codes, 1e-9, lambda c: c * c))

    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c).cast("double"))
    return _once(_once(codes, centred), correlation)


def _measures(run: Column) -> Column:
    """What the tests look at in a run, and what is usual in its encoding."""
    n = F.length(run).cast("double")
    equal = F.aggregate(
        F.array(*(F.lit(c) for c in _ALPHABET)),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(run, c, F.lit(""))), F.lit(2.0)),
    )
    classes = run
    for old, new in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]+", "0"), ("[+/=_-]+", "+")):
        classes = F.regexp_replace(classes, old, new)
    small = F.lower(run)
    ordinary = lambda e: F.struct(F.lit(e[1]).alias("equal"), F.lit(e[2]).alias("changes"), F.lit(e[3]).alias("usual"))
    return F.struct(
        n.alias("n"),
        ((equal - n) / 2).alias("pairs"),
        F.length(classes).alias("stretches"),
        F.regexp_count(small, F.lit("(?=[a-z]{2})")).alias("letters"),
        F.regexp_count(small, F.lit(f"(?={USUAL_PAIRS})")).alias("usual"),
        _correlation(run).alias("correlation"),
        F.coalesce(*(F.when(run.rlike(e[0]), ordinary(e)) for e in ENCODINGS.values())).alias("ordinary"),
    )


def _doubt(run: Column) -> Column:
    """Evidence against an ordinary run, in tenths of a power of ten, from three tests together."""
    return _once(_measures(run), _evidence)


def _evidence(run: Column) -> Column:
    n, letters, ordinary = run["n"], run["letters"], run["ordinary"]
    expected = n * (n - 1) / 2 * ordinary["equal"]
    share = F.greatest(run["pairs"] / expected, F.lit(1e-9))
    uniform = F.when(share < 1, expected * (1 - share + share * F.log(share))).otherwise(0.0)

    changes = F.least((run["stretches"] - 1) / (n - 1), F.lit(1 - 1e-9))
    mixed = F.when(changes > ordinary["changes"], (n - 1) * _apart(changes, ordinary["changes"])).otherwise(0.0)

    usual = F.greatest(run["usual"] / F.greatest(letters, F.lit(1)), F.lit(1e-9))
    serial = F.when(usual < ordinary["usual"], letters * _apart(usual, ordinary["usual"])).otherwise(0.0)

    # The chance of a chi-squared value of 2 * total with 6 / DEPENDENCE = 4 degrees of freedom.
    total = (uniform + mixed + serial) / DEPENDENCE
    evidence = F.when(run["correlation"] < 0.7, total - F.log1p(total)).otherwise(0.0)
    return F.least(F.floor(10 / math.log(10) * evidence), F.lit(_MOST)).cast("int")


def _thresholds(candidates: DataFrame) -> dict[int, int]:
    """Least evidence in every band of length that keeps the share of false discoveries.

    This is the step-up rule of Benjamini and Hochberg over a histogram of the evidence.
    """
    counts = candidates.groupBy("band", "doubt").count()
    above = Window.partitionBy("band").orderBy(F.desc("doubt"))
    whole = Window.partitionBy("band")
    rows = (
        counts.withColumn("found", F.sum("count").over(above))
        .withColumn("all", F.sum("count").over(whole))
        .where(F.pow(F.lit(10.0), -F.col("doubt") / 10) * F.col("all") <= FALSE_SHARE * F.col("found"))
        .groupBy("band")
        .agg(F.min("doubt").alias("least"))
        .collect()
    )
    return {r.band: r.least for r in rows}


def _spans(found: Column, rank: int, kind: str) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")
        ),
    )


def find_secrets(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text: one row per row of ``df`` with ``id`` and ``spans``.

    ``spans`` is an array of structs by ``start`` and then by kind: ``start`` and ``end``
    (exclusive) in characters, ``rank`` and ``kind``: ``assign``, ``access``, ``hex`` for
    known forms, ``random`` for strings that the tests find and no known one overlaps.
    Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = df.select(F.col(id_column).alias("id"), text.alias("text"))
    texts = texts.select("id", "text", matches(F.col("text"), TOKEN).alias("runs"))
    known = {
        "assign": known_secrets(F.col("text"), "assign"),
        "access": _known_in_runs(F.col("runs"), "access"),
        "hex": _known_in_runs(F.col("runs"), "hex"),
    }
    spans = F.concat(*(_spans(known[kind], rank, kind) for rank, kind in enumerate(KNOWN)))
    found = texts.select("id", spans.alias("known"), "runs")
    free = _apart_from(F.col("runs"), F.col("known"))
    judged = F.transform(
        free,
        lambda r: F.struct(
            r["start"].alias("start"),
            r["end"].alias("end"),
            F.floor(F.log2(r["end"] - r["start"])).cast("int").alias("band"),
            _doubt(r["match"]).alias("doubt"),
        ),
    )
    found = stored(found.select("id", "known", judged.alias("runs")), "secrets")
    least = _thresholds(found.select(F.inline("runs")))
    random = F.filter(
        "runs",
        lambda r: F.coalesce(
            *(F.when(r["band"] == band, r["doubt"] >= doubt) for band, doubt in least.items()), F.lit(False)
        ),
    )
    return found.select("id", F.array_sort(F.concat("known", _spans(random, len(KNOWN), "random"))).alias("spans"))


def _apart_from(runs: Column, known: Column) -> Column:
    """The runs that overlap no known secret; only stretches of these that a run touches are searched."""
    touch = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    stretch = lambda own: F.struct(
        F.array_min(F.transform(own, lambda k: k["start"])).alias("start"),
        F.array_max(F.transform(own, lambda k: k["end"])).alias("end"),
        own.alias("own"),
    )
    free = lambda stretches: F.filter(
        runs, lambda r: ~F.exists(stretches, lambda s: touch(s, r) & F.exists(s["own"], lambda k: touch(k, r)))
    )
    return F.when(F.size(known) == 0, runs).otherwise(_once(F.transform(_stretches(known), stretch), free))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a checksum of the secrets in every document."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        F.col("id").alias("doc_id"),
        *(
            F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(kind)), False))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in KNOWN
        ),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
