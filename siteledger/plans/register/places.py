"""Impute missing towns and provinces so that geocoding queries and province reports are complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, isnull, when

from siteledger.functions.addresses import clean_postcode
from siteledger.functions.text import is_blank
from siteledger.operators.picks import first_per_key
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize_sized
from siteledger.sources.tables import read_table

IMPUTED_FIELDS = {"town": "naam_plaats_vest", "province": "provincie_vest"}


def impute_missing_places(records: DataFrame) -> DataFrame:
    """Return the records missing a town or province, imputed with the most frequent value for their postcode.

    The mode is computed over all records with that postcode. Ties resolve to the first value in code point order.
    """
    place_cols = (
        when(~is_blank(column), col(column)).alias(field)
        for field, column in IMPUTED_FIELDS.items()
    )
    places = materialize_sized(
        records.select(
            "source_row", clean_postcode("postcode_vest").alias("postcode"), *place_cols
        )
    )
    frequencies = (
        places.groupBy("postcode", *IMPUTED_FIELDS)
        .count()
        .unpivot(["postcode", "count"], list(IMPUTED_FIELDS), "field", "value")
        .filter(isnotnull("value") & (col("postcode") != ""))
        .groupBy("postcode", "field", "value")
        .agg(F.sum("count").alias("votes"))
    )
    modes = first_per_key(frequencies, ["postcode", "field"], [desc("votes"), "value"])
    modes_by_postcode = modes.groupBy("postcode").agg(
        *(
            F.max(when(col("field") == field, col("value"))).alias(f"usual_{field}")
            for field in IMPUTED_FIELDS
        )
    )
    incomplete = places.filter(isnull("town") | isnull("province"))
    return lookup_join(
        incomplete, modes_by_postcode, ["postcode"], spread_by=["source_row"]
    ).select(
        "source_row",
        "postcode",
        *(
            coalesce(field, f"usual_{field}").alias(column)
            for field, column in IMPUTED_FIELDS.items()
        ),
        *(
            (isnull(field) & isnotnull(f"usual_{field}")).alias(f"{field}_filled")
            for field in IMPUTED_FIELDS
        ),
    )


def fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing towns and provinces from other records with the same postcode."""
    return impute_missing_places(read_table(spark, data_dir, "register_records"))
