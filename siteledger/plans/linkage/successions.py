"""Link closed institutions to successors with a different number, so that mergers are not counted as closures.

A successor shares a *match key* with the closed institution, based on its building, name, or the last word of its name.
It may open with that key, or be an existing institution that moves in or is renamed. Every institution that acquired a
key and outlived the closure is a *candidate*. Its odds decrease with the gap in days and with the number of competitors
that ever had the key, so a shared office or a common name is weak evidence. The best candidates are thus among the
nearest in time for each key, before and after the closure, and only those need to be looked up.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_substr,
    struct,
    unix_date,
    when,
    xxhash64,
)

from siteledger.defaults import AS_OF
from siteledger.functions.dates import parse_date
from siteledger.functions.text import normalize_text
from siteledger.operators.picks import first_per_key, top_n_per_key
from siteledger.operators.skew import join_group_aggregates
from siteledger.operators.stabbing import join_covering_periods
from siteledger.plans.linkage.institutions import parent_number
from siteledger.plans.register.cleaning import (
    PLACE_KEY,
    has_place,
    with_clean_fields,
    with_place,
    with_type_codes,
)
from siteledger.session import materialize_sized, run_concurrently
from siteledger.sources.outputs import SECTOR_COLUMN
from siteledger.sources.tables import read_table

# The attributes that must match, and the odds of a succession if a sole candidate acquires them on the closure date.
# The odds are set by hand, not fitted: the register does not record successions.
MATCH_RULES = {
    "place_and_name": (("place", "name"), 100),
    "town_and_name": (("town", "name"), 30),
    "place_and_keyword": (("place", "keyword"), 20),
    "building_and_sector": (("place", SECTOR_COLUMN), 8),
    "town_and_keyword": (("town", "keyword", SECTOR_COLUMN), 3),
}

# A gap of about a summer holiday halves the odds.
HALF_LIFE_DAYS = 30

# Number of top candidates compared per closure. The `rivals` count accounts for all the others.
MAX_CANDIDATES = 4


def extract_version_attributes(records: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Extract dates and match attributes for records of a known type. Branches share their parent's `family`."""
    typed = with_type_codes(
        records.dropna(subset=["nr_administratie"]),
        type_codes,
        "location_sector",
        how="inner",
    )
    name = nullif(normalize_text("naam_volledig"), lit(""))
    return with_place(with_clean_fields(typed)).select(
        *("source_row", "nr_administratie", "dt_in_bedrijf", "dt_uit_bedrijf"),
        parent_number().alias("family"),
        parse_date("dt_begin_record").alias("began"),
        col("location_sector").alias(SECTOR_COLUMN),
        when(has_place(), concat_ws(", ", *PLACE_KEY)).alias("place"),
        nullif(normalize_text("naam_plaats_vest"), lit("")).alias("town"),
        name.alias("name"),
        regexp_substr(name, lit(r"(?<!\p{L})\p{L}{4,}+(?=\P{L}*+$)")).alias("keyword"),
    )


def find_successors(
    records: DataFrame,
    type_codes: DataFrame,
    as_of: date = AS_OF,
    min_confidence: float = 0.5,
    half_life_days: float = HALF_LIFE_DAYS,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return each institution whose latest version had closed by `as_of`, with its best candidate (`lead`), if any.

    `evidence`, `gap_days` and `rivals` explain the match. `confidence` is the candidate's share of the total odds of a
    real closure and the top `max_candidates`. At or above `min_confidence` it is the `successor`, and `fate` is
    'succeeded' for a new institution or 'absorbed' for an existing one, instead of 'closed'.
    """
    versions = materialize_sized(extract_version_attributes(records, type_codes))
    latest = first_per_key(
        versions, ["nr_administratie"], [desc_nulls_last("began"), desc("source_row")]
    )
    closures = materialize_sized(latest.filter(col("dt_uit_bedrijf") <= as_of))
    closure_keys, occurrences = _build_match_inputs(versions, closures)
    closure_keys = closure_keys.withColumn("is_later", explode(lit([False, True])))
    # An occurrence is a candidate only until it closes. At most one per key is from the closed institution's family.
    day = col("day")
    end = col("dt_uit_bedrijf")
    is_later = col("is_later")
    occurrences = occurrences.withColumn("is_later", explode(lit([False, True])))
    validity = {
        "since": when(~is_later, day),
        "until": when(is_later, least(day, end)).otherwise(end),
    }
    nearest_first = [
        when(is_later, unix_date(day)).otherwise(-unix_date(day)),
        "nr_administratie",
    ]
    matches = join_covering_periods(
        closure_keys,
        occurrences.withColumns(validity),
        ["clue", "is_later"],
        nearest_first,
        max_candidates + 1,
    )

    candidate = col("period")
    gap = datediff("period.day", "day")
    odds = candidate["odds"] / candidate["rivals"] / (1 + (gap / half_life_days) ** 2)
    candidates = matches.filter(candidate["family"] != col("family")).select(
        "nr_administratie",
        candidate["nr_administratie"].alias("lead"),
        *(
            candidate[name].alias(name)
            for name in ("family", "is_newcomer", "evidence", "rivals")
        ),
        gap.alias("gap_days"),
        odds.alias("odds"),
    )
    is_confident = col("confidence") >= min_confidence
    outcome = (
        when(is_confident & col("is_newcomer"), "succeeded")
        .when(is_confident, "absorbed")
        .otherwise("closed")
    )
    return closures.join(
        _select_best_candidates(candidates, max_candidates), "nr_administratie", "left"
    ).select(
        "nr_administratie",
        SECTOR_COLUMN,
        col("dt_uit_bedrijf").alias("closed_on"),
        outcome.alias("fate"),
        when(is_confident, col("lead")).alias("successor"),
        *("lead", "evidence", "gap_days", "rivals", "confidence"),
    )


def _build_match_inputs(versions: DataFrame, closures: DataFrame) -> list[DataFrame]:
    """Return closure match keys and first occurrences with `rivals` counts, both with `clue` as a numeric ID."""
    occurrences = materialize_sized(
        _find_first_occurrences(versions, _find_shared_rule_masks(versions, closures))
    )
    key_counts = occurrences.groupBy("clue").agg(
        greatest(count("*") - 1, lit(1)).alias("rivals")
    )
    key_counts = materialize_sized(
        key_counts.withColumn("number", monotonically_increasing_id())
    )
    closure_keys = _with_match_keys(closures).select(
        "nr_administratie", "family", "clue", col("dt_uit_bedrijf").alias("day")
    )

    def encode_keys(df: DataFrame) -> DataFrame:
        joined = join_group_aggregates(
            df, key_counts, ["clue"], "rivals", spread_by=["family"]
        )
        return materialize_sized(
            joined.drop("clue").withColumnRenamed("number", "clue")
        )

    return run_concurrently(
        versions.sparkSession,
        lambda: encode_keys(closure_keys).drop("rivals"),
        lambda: encode_keys(occurrences),
    )


def _find_shared_rule_masks(versions: DataFrame, closures: DataFrame) -> DataFrame:
    """Return each family's bitmask (`kinds`) of rules for which it shares a key with another family and a closure.

    This prunes most keys, as no others can yield a candidate. Only hashes are compared; a collision just keeps a rule.
    """
    key_hash = xxhash64("clue").alias("mark")
    family_hashes = materialize_sized(
        _with_match_keys(versions).select("family", "kind", key_hash).distinct()
    )
    shared_hashes = family_hashes.groupBy("mark").count().filter("count > 1")
    candidate_hashes = materialize_sized(
        shared_hashes.join(
            _with_match_keys(closures).select(key_hash), "mark", "left_semi"
        )
    )
    matched = join_group_aggregates(
        family_hashes,
        candidate_hashes,
        ["mark"],
        "count",
        "left_semi",
        spread_by=["family"],
    )
    return matched.groupBy("family").agg(bit_or("kind").alias("kinds"))


def _find_first_occurrences(versions: DataFrame, rule_masks: DataFrame) -> DataFrame:
    """Find the first `day` each family had each key in its rule mask: its opening date, or a later version's start."""
    version_stats = versions.groupBy("nr_administratie", "family")
    version_stats = version_stats.agg(
        F.min("began").alias("first_began"), count("*").alias("lines")
    )
    version_stats = materialize_sized(
        version_stats.join(rule_masks, "family").drop("family")
    )
    joined = join_group_aggregates(
        versions, version_stats, ["nr_administratie"], "lines", spread_by=["source_row"]
    )
    is_first = col("began").eqNullSafe(col("first_began"))
    day = when(is_first, coalesce("dt_in_bedrijf", "began")).otherwise(col("began"))
    is_newcomer = is_first & (col("nr_administratie") == col("family"))
    keyed = _with_match_keys(
        joined.withColumns({"day": day, "is_newcomer": is_newcomer}).dropna(
            subset=["day"]
        )
    )
    output_columns = (
        "clue",
        "evidence",
        "odds",
        "family",
        "nr_administratie",
        "day",
        "is_newcomer",
        "dt_uit_bedrijf",
    )
    order = ["day", "nr_administratie", desc("source_row")]
    eligible = keyed.filter(col("kind").bitwiseAND(col("kinds")) != 0)
    return first_per_key(eligible, ["clue", "family"], order).select(*output_columns)


def _select_best_candidates(candidates: DataFrame, max_candidates: int) -> DataFrame:
    """Return each institution's top candidate with its `confidence`. Each family counts once, by its best match."""
    order = [desc("odds"), "lead", "evidence"]
    best_per_family = first_per_key(candidates, ["nr_administratie", "family"], order)
    ranked = top_n_per_key(
        best_per_family, ["nr_administratie"], order, max_candidates, "rank"
    )
    rank_window = Window.partitionBy("nr_administratie").orderBy("rank")
    total_odds = F.sum("odds").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return ranked.withColumn("confidence", col("odds") / (1 + total_odds)).filter(
        "rank = 1"
    )


def _with_match_keys(versions: DataFrame) -> DataFrame:
    """Explode versions into one row per non-null match key (`clue`), with the rule's name (`evidence`) and `odds`.

    `kind` is the bit flag that identifies the rule.
    """

    def build_match_struct(
        rule_name: str, attributes: tuple[str, ...], odds: float
    ) -> Column:
        rule_bit = lit(1 << list(MATCH_RULES).index(rule_name)).alias("kind")
        match_key = concat(
            *(concat(attribute, lit("\n")) for attribute in attributes), lit(rule_name)
        )
        return struct(
            match_key.alias("clue"),
            lit(rule_name).alias("evidence"),
            lit(odds).alias("odds"),
            rule_bit,
        )

    match_structs = array(
        *(
            build_match_struct(rule_name, *rule)
            for rule_name, rule in MATCH_RULES.items()
        )
    )
    return versions.select("*", inline(match_structs)).dropna(subset=["clue"])


def infer_successions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every closed institution with its most likely successor and a confidence score."""
    records = read_table(spark, data_dir, "register_records")
    return find_successors(records, read_table(spark, data_dir, "type_codes"), as_of)
