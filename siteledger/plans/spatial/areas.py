"""Aggregate locations into grid cells, campuses and regions for mapping and planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, floor, lit

from siteledger.functions.geo import COUNTRY_BOUNDS
from siteledger.operators.proximity import with_cluster
from siteledger.operators.regions import with_region
from siteledger.operators.skew import lookup_join
from siteledger.plans.spatial.sites import load_active_sites, load_sites
from siteledger.session import materialize, new_scratch_folder
from siteledger.sources.outputs import (
    SECTOR_COLUMN,
    JobResult,
    SectorOutput,
    build_count_metrics,
)
from siteledger.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from siteledger.taxonomy import GEOCODED_SECTORS

# Cells are about one kilometre wide. Powers of two keep cell boundaries exact in floating point.
ROWS_PER_DEGREE = 128
COLUMNS_PER_DEGREE = 64

CAMPUS_METRES = 50
REGIONS_PER_SECTOR = 12

DENSITY_GRID_SCHEMA = build_schema(
    education_sector=TEXT,
    cell_row=INT,
    cell_column=INT,
    active=LONG,
    historical=LONG,
    mean_latitude=DOUBLE,
    mean_longitude=DOUBLE,
)


def build_density_grid(sites: DataFrame) -> DataFrame:
    """Count active and historical sites and average their coordinates per sector and grid cell."""
    row = floor(col("latitude") * ROWS_PER_DEGREE)
    column = floor(col("longitude") * COLUMNS_PER_DEGREE)
    return sites.groupBy(
        SECTOR_COLUMN,
        row.cast(INT).alias("cell_row"),
        column.cast(INT).alias("cell_column"),
    ).agg(
        count_if("is_active").alias("active"),
        count_if(~col("is_active")).alias("historical"),
        avg("latitude").alias("mean_latitude"),
        avg("longitude").alias("mean_longitude"),
    )


def assign_campuses(sites: DataFrame, within_m: float = CAMPUS_METRES) -> DataFrame:
    """Assign each site to a campus: a connected component of neighbouring sites, across all sectors."""
    clustered = materialize(
        with_cluster(sites, within_m, COUNTRY_BOUNDS).select(
            "source_row", SECTOR_COLUMN, "component"
        )
    )
    campus_stats = clustered.groupBy("component").agg(
        F.min("source_row").alias("campus_id"),
        count("*").alias("locations"),
        count_distinct(SECTOR_COLUMN).cast(INT).alias("sector_count"),
    )
    return lookup_join(clustered, campus_stats, ["component"], "inner").drop(
        "component", SECTOR_COLUMN
    )


def assign_planning_regions(
    sites: DataFrame, regions: int = REGIONS_PER_SECTOR
) -> DataFrame:
    """Return each site with the number and centre of the nearest planning region in its sector."""
    return with_region(
        sites, SECTOR_COLUMN, GEOCODED_SECTORS, regions, COUNTRY_BOUNDS
    ).select(
        "source_row",
        SECTOR_COLUMN,
        "region_no",
        col("centre.latitude").alias("centre_latitude"),
        col("centre.longitude").alias("centre_longitude"),
    )


def run_density_grid(
    spark: SparkSession,
    data_dir: str,
    output: str,
    sectors: Sequence[str] = GEOCODED_SECTORS,
) -> JobResult:
    """Write a density grid per sector, for maps that cannot render every point."""
    return SectorOutput(spark, output, DENSITY_GRID_SCHEMA).publish(
        sectors,
        build=lambda _: build_density_grid(load_sites(spark, data_dir)),
        as_csv=lambda _, cells: cells,
        report=lambda cells: [build_count_metrics(cells, {"cells": lit("")})],
    )


def facility_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded locations in grid cells of about one kilometre."""
    return run_density_grid(
        spark, data_dir, new_scratch_folder(spark, "grid")
    ).complete_rows()


def campus_clusters(
    spark: SparkSession, data_dir: str, within_m: float = CAMPUS_METRES
) -> DataFrame:
    """Cluster neighbouring active locations into campuses across sectors."""
    return assign_campuses(load_active_sites(spark, data_dir), within_m)


def planning_regions(
    spark: SparkSession, data_dir: str, regions: int = REGIONS_PER_SECTOR
) -> DataFrame:
    """Cluster each sector's active locations into compact regions by their coordinates."""
    return assign_planning_regions(load_active_sites(spark, data_dir), regions)
