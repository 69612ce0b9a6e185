"""URL allowlist and blocklist matching on host and path, implemented as a sort-merge range join.

Hosts are keyed by their reversed labels, so ``net.example.`` is a prefix of every subdomain's key.
The keys sharing a prefix form an interval, and any two such intervals are nested or disjoint. A
single sweep over the sorted URLs and interval endpoints therefore finds each URL's matching rules:
they are the stack of intervals that are open at the URL's position.

The first sweep matches hosts and the second matches paths. The rules table can be any size and is
never collected to the driver. Everything runs in Spark SQL.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from riskloom.functions.arrays import named_struct
from riskloom.llm.key_ranges import RangePartitioner
from riskloom.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(spark: SparkSession, verdicts: dict[str, str]) -> DataFrame:
    """Create a rules DataFrame from a small mapping such as ``{"example.com/de/": "block"}``."""
    rules = arrays_zip(
        lit(list(verdicts)).cast("array<string>").alias("rule"),
        lit(list(verdicts.values())).cast("array<string>").alias("verdict"),
    )
    host, path = (regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2))
    raw_rules = spark.range(0, 1, 1, 1).select(inline(rules))
    return raw_rules.select(host.alias("host"), path.alias("path"), "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, key_col: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Return ``key_col``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host and then by block over allow. Unmatched URLs get the ``default``
    verdict. A null rule path matches every path; rules with a null host, a NUL character or an
    unknown verdict are ignored.

    Null keys and duplicate rows are evaluated like any other row, extra columns are ignored, and
    either input may be empty.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    urls = checkpoint(
        pages.select(
            monotonically_increasing_id().alias("row_id"),
            col(key_col).alias("page"),
            _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
    )
    rules = checkpoint(_normalize_rules(rules))
    host_key = _reverse_host(col("host"))

    host_prefixes = rules.select(
        host_key.alias("key"), host_key.alias("entry")
    ).distinct()
    host_matches = _match_prefixes(
        urls.select("row_id", "path", host_key.alias("key")), host_prefixes
    )
    probes = host_matches.select("row_id", "path", explode("stack").alias("ruled_host"))
    probes = probes.select("row_id", concat_ws("/", "ruled_host", "path").alias("key"))

    rule_name = concat("host", "path")
    entry = named_struct(
        length=length(rule_name),
        host_length=length("host"),
        rule=rule_name,
        verdict=col("verdict"),
    )
    path_prefixes = rules.select(concat_ws("/", host_key, "path"), entry).toDF(
        "key", "entry"
    )
    best_match = F.max(array_max("stack")).alias("winner")
    best_matches = (
        _match_prefixes(checkpoint(probes), path_prefixes)
        .groupBy("row_id")
        .agg(best_match)
    )
    return urls.join(best_matches, "row_id", "left").select(
        col("page").alias(key_col),
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by host and path, preferring block over allow."""
    path = coalesce("path", lit(""))
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"), path.alias("path"), "verdict"
    )
    is_valid = ~col("host").rlike(r"[/\x00]") & ~col("path").contains("\0")
    valid_rules = rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return valid_rules.groupBy("host", "path").agg(verdict.alias("verdict"))


def _match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return points whose ``key`` matches a prefix, with each matching ``entry`` in ``stack``.

    The key space is range-partitioned into balanced partitions, one per task. Each interval is
    replicated to every partition it overlaps, so every task can start with an empty stack. A
    point's position is salted with a hash of its ``row_id`` so that a hot key can be split across
    partitions.
    """
    key = col("key").cast("binary")
    # Byte 0xFF never occurs in UTF-8, so this sorts after every key that has the prefix.
    upper_bound = concat(key, lit(b"\xff"))
    intervals = prefixes.select(key.alias("low"), upper_bound.alias("high"), "entry")
    points = points.select(
        concat(key, lit(b"\0"), unhex(F.hex(xxhash64("row_id")))).alias("position"),
        struct(*points.drop("key").columns).alias("point"),
    )
    partitioner = RangePartitioner(
        points.select("position").union(intervals.select("low"))
    )

    partition_ids = sequence(
        partitioner.number_of(col("low")), partitioner.number_of(col("high"))
    )
    endpoints = array(
        named_struct(position=col("low"), step=lit(1)),
        named_struct(position=col("high"), step=lit(-1)),
    )
    replicated_intervals = intervals.withColumn("range", explode(partition_ids))
    interval_events = replicated_intervals.select("range", "entry", inline(endpoints))
    point_events = points.withColumns(
        {"range": partitioner.number_of(col("position")), "step": lit(0)}
    )

    sweep_window = Window.partitionBy("range").orderBy("position")
    running_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    depth = F.sum("step").over(running_window).cast("int").alias("depth")
    max_depth = interval_events.select(depth).agg(F.max("depth")).first()[0] or 1
    push_depth = when(col("step") == 1, col("depth"))
    stack_entries = [
        last(when(push_depth == level, col("entry")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        interval_events.unionByName(point_events, allowMissingColumns=True)
        .repartitionById(len(partitioner), "range")
        .select("*", depth)
        .select(
            "point", "step", F.slice(array(*stack_entries), 1, "depth").alias("stack")
        )
        .filter("step = 0 AND size(stack) > 0")
        .select("point.*", "stack")
    )


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
