"""Entity resolution for organisation names.

Spellings that differ only in case, accents, punctuation, spacing or legal form share a match key (``folded``). A rare
match key is then treated as a typo of a much more frequent one at edit distance 1.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    length,
    lit,
    md5,
    mode,
    regexp_replace,
    struct,
    trim,
    unhex,
    when,
    xxhash64,
)

from sectorpulse.functions.numbers import sum_columns
from sectorpulse.functions.text import name_match_key, null_if_empty
from sectorpulse.operators.graph import connected_components
from sectorpulse.operators.joins import salted_join
from sectorpulse.schemas import EVENT_ID, SECTORS
from sectorpulse.scratch import materialize

# Minimum frequency ratio of the correct spelling to a typo. Using a ratio keeps groups independent of data volume.
TYPO_FREQUENCY_RATIO = 5
# Short names, such as acronyms, can be one edit apart by chance. The required ratio is multiplied for each character
# by which the longer name falls short of DISTINCTIVE_LENGTH, and again if the two names are in different sectors.
DISTINCTIVE_LENGTH = 6
PER_MISSING_CHARACTER = 4
FOR_ANOTHER_SECTOR = 10

# Blocking patterns at position i: a wildcard replacing the character, a wildcard before it, or it and the next in
# either order. Two names share a pattern if and only if one substitution, insertion, deletion or swap makes them equal.
_BIGRAM_EXPR = "substr(folded, i, 2)"
_TYPO_PATTERN_EXPRS = (
    "concat(left(folded, i - 1), '?', substr(folded, i + 1))",
    "concat(left(folded, i - 1), '?', substr(folded, i))",
    f"concat(left(folded, i - 1), '~', least({_BIGRAM_EXPR}, reverse({_BIGRAM_EXPR})), substr(folded, i + 2))",
)


def resolve_names(events: DataFrame) -> DataFrame:
    """Map every spelling of an actor to its ``canonical_name``, the one with the most events in its group.

    ``events`` is the distinct event count for the spelling. ``match`` describes how it relates to the canonical name:
    ``canonical``, ``format`` or ``spelling``.
    """
    unpivot_expr = "stack(2, actor1name, actor1type1code, actor2name, actor2type1code) AS (name, sector)"
    actors = events.selectExpr(EVENT_ID, unpivot_expr).filter(trim("name") != "")
    primary_sector = mode(
        when(col("sector").isin(*SECTORS), col("sector")), deterministic=True
    )
    name_counts = actors.groupBy("name").agg(
        count_distinct(EVENT_ID).alias("events"), primary_sector.alias("sector")
    )
    match_key = coalesce(null_if_empty(name_match_key("name")), trim("name"))
    spellings = materialize(name_counts.withColumn("folded", match_key), "spellings")

    components = connected_components(_link_typos(spellings)).withColumnRenamed(
        "node", "folded"
    )
    clustered = materialize(
        spellings.join(components, "folded", "left").withColumn(
            "component", coalesce("component", "folded")
        ),
        "names",
    )
    top_spelling = F.min(
        struct(-col("events"), col("name") != col("folded"), "name", "folded")
    )
    canonical = clustered.groupBy("component").agg(top_spelling.alias("canonical"))
    match_type = (
        when(col("name") == col("canonical.name"), "canonical")
        .when(col("folded") == col("canonical.folded"), "format")
        .otherwise("spelling")
    )
    return salted_join(clustered, canonical, "component").select(
        "name",
        col("canonical.name").alias("canonical_name"),
        match_type.alias("match"),
        "events",
    )


def _link_typos(spellings: DataFrame) -> DataFrame:
    """Return edges from each misspelt name ``a`` to the most frequent name ``b`` at edit distance 1.

    Names that share a pattern are all one edit apart, so each is compared only with the most frequent one, avoiding a
    pairwise join. Names with different digits, such as numbered districts, never match. Names and patterns are
    shuffled as hashes, so shuffle size is linear rather than quadratic in name length.
    """
    primary_sector = F.max(struct("events", "sector"))["sector"].alias("sector")
    totals = spellings.groupBy("folded").agg(*sum_columns("events"), primary_sector)
    names = materialize(totals.withColumn("id", unhex(md5("folded"))), "folded-names")
    # Repartition first: each name explodes into dozens of rows, which Spark cannot anticipate when sizing tasks.
    positions = (
        names.repartition(names.sparkSession.sparkContext.defaultParallelism, "id")
        .select(
            "folded",
            struct("events", length("folded").alias("length"), "id", "sector").alias(
                "name"
            ),
            regexp_replace("folded", "[^0-9]", "").alias("digits"),
        )
        .withColumn("i", expr("explode(sequence(1, length(folded) + 1))"))
    )
    hashes = array(
        *(xxhash64(expr(pattern), "digits") for pattern in _TYPO_PATTERN_EXPRS)
    )
    patterns = positions.select("name", explode(hashes).alias("pattern"))
    # A pattern matches at most one name per character of the alphabet, so window partitions stay small.
    candidates = patterns.withColumn(
        "favourite", F.max("name").over(Window.partitionBy("pattern"))
    )
    best = (
        candidates.filter("favourite.id != name.id")
        .groupBy("name")
        .agg(F.max("favourite").alias("favourite"))
    )

    missing_chars = greatest(
        DISTINCTIVE_LENGTH - greatest("name.length", "favourite.length"), lit(0)
    )
    sector_penalty = when(
        col("name.sector") != col("favourite.sector"), FOR_ANOTHER_SECTOR
    ).otherwise(1)
    min_ratio = (
        TYPO_FREQUENCY_RATIO
        * F.pow(lit(PER_MISSING_CHARACTER), missing_chars)
        * sector_penalty
    )
    typos = best.filter(
        (col("favourite.events") > 0)
        & (col("name.events") * min_ratio <= col("favourite.events"))
    )
    edges = typos.selectExpr("name.id AS id", "favourite.id AS favourite")
    named_edges = edges.join(names.selectExpr("id", "folded AS a"), "id")
    return named_edges.join(
        names.selectExpr("id AS favourite", "folded AS b"), "favourite"
    ).select("a", "b")
