"""URL filters: curated rules, and association rules mined from reviewed addresses.

A curated rule fits a host with all of its subdomains below a path, and the longest
rule wins.  For the other addresses, FP-growth mines which combinations of URL tokens
reviewers blocked or allowed.  Of the combinations that are frequent and sure enough, the
surest one that an address holds decides.  Each one is indexed by its rarest token, so an
address meets only combinations that could fit it.

Everything is built from column functions and joins.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import read
from feedframe.session import stored

#: Host, path and verdict of the curated rules.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Share of reviewed addresses that a combination must occur in with its verdict.
SUPPORT = 0.003
#: Share of reviewed addresses with a combination that must have its verdict.
CONFIDENCE = 0.6
_VERDICT = "verdict="
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``."""
    longest = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(
        *(
            F.when(
                ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
            )
            for h, p, verdict in longest
        ),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _tokens(url: Column) -> Column:
    """Words of the address, marked by the part that they stand in."""
    part = lambda name, text, cut: F.transform(F.split(text, cut), lambda t: F.concat(F.lit(name), t))
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    found = F.concat(
        part("host:", host_of(url), r"[.-]"), part("path:", path_of(url), r"[/._-]"), part("query:", query, "[&=]")
    )
    return F.array_distinct(F.filter(found, lambda t: ~t.endswith(":")))


def reviewed_tokens(reviews: DataFrame) -> DataFrame:
    """``tokens`` and ``verdict`` of the reviews that say ``allow`` or ``block``.

    Case and padding don't matter, and an address without a scheme begins with its host.
    An address reviewed more than once counts each time.
    """
    url, verdict = (F.lower(F.trim(F.col(c))) for c in ("url", "verdict"))
    whole = F.when(url.contains("://"), url).otherwise(F.concat(F.lit("http://"), url))
    return reviews.select(_tokens(whole).alias("tokens"), verdict.alias("verdict")).where(
        "tokens IS NOT NULL AND verdict IN ('allow', 'block')"
    )


def _items(labelled: DataFrame, n: int) -> list[str]:
    """Tokens worth combining: ``1 / SUPPORT`` times the tokens of an address at most.

    Of tokens that always come together one is taken, since every subset of them would
    make as good a rule.
    """
    rows = labelled.select(F.xxhash64("tokens").alias("row"), F.explode("tokens").alias("token"))
    places = (F.bit_xor("row").alias("odd"), F.sum(F.shiftright("row", 24)).alias("sum"))
    often = rows.groupBy("token").agg(F.count("*").alias("n"), *places).where(F.col("n") >= SUPPORT * n)
    return [r.token for r in often.groupBy("n", "odd", "sum").agg(F.min("token").alias("token")).collect()]


def mine_token_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that go with a verdict, from ``tokens`` and ``verdict``.

    Returns ``rule`` (sorted tokens), its ``verdict``, how ``sure`` it is (its confidence,
    less for rules seen seldom) and ``rarest``, the token to look it up by.  A combination
    is left out if a part of it is at least as sure of the same verdict.
    """
    labelled = stored(labelled, "url_rules")
    n = labelled.count()
    tokens = F.array_intersect("tokens", F.array(*map(F.lit, _items(labelled, n))).cast("array<string>"))
    baskets = labelled.select(F.array_append(tokens, F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=SUPPORT, minConfidence=CONFIDENCE).fit(baskets)
    right = F.col("support") * n
    found = model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT)).select(
        F.array_sort("antecedent").alias("rule"),
        F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 5).alias("verdict"),
        ((right + 1) / (right / F.col("confidence") + 2)).alias("sure"),
    )
    often = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
    indexed = stored(
        found.select("*", F.explode("rule").alias("token"))
        .join(often, "token")
        .groupBy("rule", "verdict", "sure")
        .agg(F.min(F.struct("count", "token")).getField("token").alias("rarest")),
        "url_rules",
    )
    parts = indexed.select(F.col("rule").alias("part"), "verdict", F.col("sure").alias("part_sure"), F.col("rarest").alias("token"))
    needless = (
        indexed.select("rule", "verdict", "sure", F.explode("rule").alias("token"))
        .join(parts, ["token", "verdict"])
        .where((F.size("part") < F.size("rule")) & (F.col("part_sure") >= F.col("sure")))
        .where(F.size(F.array_except("part", "rule")) == 0)
        .select("rule", "verdict")
    )
    return indexed.join(needless, ["rule", "verdict"], "left_anti")


def filter_urls(
    df: DataFrame, reviews: DataFrame, url_column: str = "url", rules: list[tuple[str, str, str]] = RULES
) -> DataFrame:
    """``df`` with a struct column ``filtered``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the curated rule that decided, or null where the mined combinations did:
    the surest one decides, and an address without any is allowed.  They are mined from
    ``reviews``, with ``url`` and ``verdict``; without any, nothing more is blocked.  Null addresses and
    those without ``://`` have an empty host and path.  A column named ``filtered`` is replaced.
    """
    kept = [c for c in df.columns if c != "filtered"]
    url = F.coalesce(F.col(url_column), F.lit(""))
    distinct = df.select(url.alias("url")).distinct()
    known = stored(
        distinct.select(
            F.xxhash64("url").alias("key"),
            _rule_for(host_of(F.col("url")), path_of(F.col("url")), rules).getField("verdict").alias("verdict"),
            _tokens(F.col("url")).alias("tokens"),
        ),
        "url_rules",
    )
    mined = mine_token_rules(reviewed_tokens(reviews)).withColumnRenamed("verdict", "mined")
    decided = (
        known.where("verdict IS NULL")
        .select("key", "tokens", F.explode("tokens").alias("rarest"))
        .join(mined, "rarest")
        .where(F.size(F.array_except("rule", "tokens")) == 0)
        .groupBy("key")
        .agg(F.max(F.struct("sure", "mined")).getField("mined").alias("mined"))
    )
    fitting = _rule_for(F.col("host"), F.col("path"), rules)
    return (
        df.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), url.alias("url"))
        .select("row", F.xxhash64("url").alias("key"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .join(decided, "key", "left")
        .select(
            *(F.col("row").getField(c).alias(c) for c in kept),
            F.struct(
                "host",
                "path",
                fitting["rule"].alias("rule"),
                F.coalesce(fitting["verdict"], "mined", F.lit("allow")).alias("verdict"),
            ).alias("filtered"),
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, read(spark, tables_dir, "page_reviews")).select("page_id", "filtered.*")
