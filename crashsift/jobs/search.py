"""Search jobs: the saved searches, form search, counts, display order and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.constants import CASE_VIEWER_PREFIX, RESULT_COLUMNS, SEARCH_PLANES
from crashsift.operators.ordering import display_order, with_position
from crashsift.plans import by_plane, search_table
from crashsift.plans.search import SearchParams, form_search, vehicle_search
from crashsift.session import work_dir
from crashsift.sources.export import export_csv, read_export
from crashsift.sources.tables import Release

# The most common legacy make in the releases, and one of its models.
HOT_MAKE = 20
HOT_MODEL = 402
# A make in the VPIC coding system.
VPIC_MAKE = 580


def run_search(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Run one search over the release tables of ``data_dir``."""
    params.setdefault("viewer_prefix", CASE_VIEWER_PREFIX)
    return vehicle_search(Release(spark, data_dir), SearchParams(**params))


def search_hot_make_any_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle of make 20 over all releases with both delta-V values, any plane."""
    return run_search(spark, data_dir, make=HOT_MAKE)


def search_hot_make_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make 20 vehicles damaged on the front in either role, with front-scoped delta-V."""
    return run_search(spark, data_dir, make=HOT_MAKE, plane="F")


def search_hot_make_front_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make 20 vehicles whose front damage came from another vehicle."""
    return run_search(spark, data_dir, make=HOT_MAKE, plane="F", contacts_only=True)


def search_hot_model_front_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 402 of make 20, front damage, 2024 release."""
    return run_search(spark, data_dir, make=HOT_MAKE, model=HOT_MODEL, plane="F", years=(2024,))


def search_hot_model_front_2024_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 402 of make 20, front damage from another vehicle (object-class coding), 2024."""
    return run_search(
        spark, data_dir, make=HOT_MAKE, model=HOT_MODEL, plane="F", years=(2024,), contacts_only=True
    )


def search_by_vpic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of make 580 in the VPIC coding system, damaged on the front."""
    return run_search(spark, data_dir, make=VPIC_MAKE, vpic=True, plane="F")


def search_model_year_dv_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 402 of make 20, model years 2015-2020, rear damage, preferred delta-V 10-30 mph."""
    return run_search(
        spark, data_dir, make=HOT_MAKE, model=HOT_MODEL, modelyr_min=2015, modelyr_max=2020,
        plane="B", dv_min=10.0, dv_max=30.0,
    )


def search_lowercase_plane_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make 20, undercarriage damage from another vehicle, plane typed as 'u'."""
    return run_search(spark, data_dir, make=HOT_MAKE, plane="u", contacts_only=True)


def search_missing_event_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make 20 in the 2018 release, left side, contacts only: both event filters fail open."""
    return run_search(spark, data_dir, make=HOT_MAKE, plane="L", contacts_only=True, years=(2018,))


def form_search_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search from form labels: make 20's label, model (20, 402)'s label and 'Front'."""
    rel = Release(spark, data_dir)
    make_label = rel.catalog("make_labels").where(F.col("MAKE") == HOT_MAKE).select("LABEL").first()
    model_label = (
        rel.catalog("model_labels")
        .where((F.col("MAKE") == HOT_MAKE) & (F.col("MODEL") == HOT_MODEL))
        .select("LABEL")
        .first()
    )
    if make_label is None or model_label is None:
        raise ValueError(f"make {HOT_MAKE} or its model {HOT_MODEL} has no label")
    return form_search(rel, make_label["LABEL"], model_label["LABEL"], "Front")


def result_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the make-20 front search (vehicle rows) and the distinct case numbers among them."""
    result = search_hot_make_front(spark, data_dir)
    return result.agg(
        F.count(F.lit(1)).alias("RESULT_ROWS"), F.count_distinct("CASEID").alias("DISTINCT_CASES")
    )


def order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The make-20 front search in display order, with POSITION 1..n."""
    ordered = with_position(search_hot_make_front(spark, data_dir), display_order())
    return ordered.select("POSITION", *RESULT_COLUMNS)


def export_search_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ordered make-20 front search as CSV and return the file read back."""
    path = work_dir(spark, "export_search_csv")
    written = export_csv(order_results(spark, data_dir), path)
    return read_export(spark, written)


def search_counts_by_make_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-row counts of every make's search for 'Any' and each plane, with and without contacts."""
    rel = Release(spark, data_dir)
    return by_plane.search_counts(
        rel.typed("gv"), rel.typed("crash_event"), rel.typed("cdc"), rel.typed("edrcollect"),
        rel.typed("edrevent"), ["MAKE"], SEARCH_PLANES,
    )


def search_counts_by_model_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-row counts of every (make, model) search for each plane, no contact filter."""
    rel = Release(spark, data_dir)
    counts = by_plane.search_counts(
        rel.typed("gv"), rel.typed("crash_event"), rel.typed("cdc"), rel.typed("edrcollect"),
        rel.typed("edrevent"), ["MAKE", "MODEL"], SEARCH_PLANES, with_any=False, with_contacts=False,
    )
    return counts.select("MAKE", "MODEL", "PLANE", "RESULT_ROWS")


def publish_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table from which every search is a plain filter and return it."""
    return search_table.publish_search_table(Release(spark, data_dir), work_dir(spark, "publish_search_table"))


def range_count_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result counts of every make's search up to any model year and delta-V."""
    return search_table.range_count_index(publish_search_table(spark, data_dir))
