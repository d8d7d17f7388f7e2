"""Link institutions by administration number and shared addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    max_by,
    size,
    sort_array,
    substring_index,
    when,
)

from siteledger.operators.components import with_connected_component
from siteledger.operators.skew import lookup_join
from siteledger.plans.locations.building import load_locations
from siteledger.plans.register.cleaning import (
    PLACE_KEY,
    has_place,
    with_clean_fields,
    with_place,
    with_type_codes,
)
from siteledger.session import materialize
from siteledger.sources.outputs import SECTOR_COLUMN
from siteledger.sources.tables import read_table


def parent_number() -> Column:
    """Extract the parent institution number. Branch numbers have the form `<parent>-<serial>`."""
    return substring_index("nr_administratie", "-", 1)


def build_branch_links(records: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Count institution records and branches per parent number, and flag whether either is missing."""
    records_with_id = records.dropna(subset=["nr_administratie"])
    classified = with_type_codes(
        records_with_id, type_codes, "location_sector", "code_role", how="inner"
    )
    is_institution = col("code_role") == "institution"
    institution_sector = when(is_institution, col("location_sector")).alias(
        SECTOR_COLUMN
    )
    roles = classified.groupBy("nr_administratie", "code_role", institution_sector)
    roles = roles.agg(
        count("*").alias("records"), F.max("source_row").alias("last_row")
    )
    parents = roles.groupBy(parent_number().alias("parent_number")).agg(
        max_by(SECTOR_COLUMN, when(is_institution, col("last_row"))).alias(
            SECTOR_COLUMN
        ),
        F.sum(when(is_institution, col("records")).otherwise(0)).alias(
            "institution_records"
        ),
        count_if(col("code_role") == "location").alias("branches"),
    )
    status = when(col("branches") == 0, "no_locations").when(
        col("institution_records") == 0, "no_institution"
    )
    return parents.withColumn("link_status", status.otherwise("linked"))


def find_multi_sector_places(locations: DataFrame) -> DataFrame:
    """Return places with active locations in two or more sectors."""
    by_place = (
        with_place(locations.filter("is_active"))
        .filter(has_place())
        .groupBy(*PLACE_KEY)
    )
    place_summary = by_place.agg(
        sort_array(collect_set(SECTOR_COLUMN)).alias("sectors"),
        count("*").alias("locations"),
    )
    return place_summary.filter(size("sectors") > 1).select(
        *PLACE_KEY,
        array_join("sectors", ",").alias("sectors"),
        size("sectors").alias("sector_count"),
        "locations"
    )


def build_site_networks(records: DataFrame) -> DataFrame:
    """Assign each institution to a network: its connected component in the graph of shared places.

    Each institution is linked only to the institution with the lowest ID at each of its places. This yields the same
    components as linking every pair, with one edge per occupant even at a heavily shared address.
    """
    id_column = "nr_administratie"
    records_with_place = with_place(
        with_clean_fields(records.dropna(subset=[id_column]))
    )
    occupants = materialize(records_with_place.select(id_column, *PLACE_KEY).distinct())
    hubs = (
        occupants.filter(has_place())
        .groupBy(*PLACE_KEY)
        .agg(F.min(id_column).alias("host"))
    )
    edges = materialize(
        lookup_join(occupants, hubs, PLACE_KEY, spread_by=[id_column]).select(
            id_column, "host"
        )
    )
    is_hub = col(id_column) == col("host")

    institutions = edges.groupBy(id_column).agg(count_if(is_hub).alias("places"))
    members = materialize(
        with_connected_component(institutions, id_column, edges.filter(~is_hub))
    )
    networks = members.groupBy("component").agg(
        F.min(id_column).alias("network_id"),
        count("*").alias("institutions"),
        F.sum("places").alias("places"),
    )
    return lookup_join(members.drop("places"), networks, ["component"], "inner").drop(
        "component"
    )


def institution_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link branches to their parent by number, flagging orphan branches and institutions without branches."""
    return build_branch_links(
        read_table(spark, data_dir, "register_records"),
        read_table(spark, data_dir, "type_codes"),
    )


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings shared by multiple sectors, which the per-sector files cannot show."""
    return find_multi_sector_places(load_locations(spark, data_dir))


def institution_site_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group institutions by any addresses they have ever shared, to identify possible mergers."""
    return build_site_networks(read_table(spark, data_dir, "register_records"))
