"""Maintenance jobs for warehouse tables that leave their contents unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slabledger.functions.searches import search_key
from slabledger.jobs.documents import HITS_EXPORT
from slabledger.jobs.loading import ReconciliationError
from slabledger.plans.stores import compute_monthly_control_totals, sale_month
from slabledger.sources import live_sales, tables
from slabledger.sources.warehouse import Table, Warehouse, new_run_id


def adopt_table(spark: SparkSession, table: str, source: str, output: str) -> DataFrame:
    """Register existing Parquet files from earlier runs as a table, without copying them."""
    warehouse = Warehouse(spark, output)
    with warehouse.run(new_run_id("adopt")) as run:
        run.adopt(tables.get_table(table), source)
    return warehouse.read(tables.get_table(table))


def index_sales(spark: SparkSession, output: str) -> DataFrame:
    """Cluster the sales table by sale date and rebuild its item index and search counts.

    Loads maintain all three, so this is only needed for an adopted table, whose files may be
    unsorted. Returns the search counts.
    """
    warehouse = Warehouse(spark, output)
    with warehouse.run(new_run_id("index-sales")) as run:
        live_sales.replace(run, tables.SALES.clustered(warehouse.read(tables.SALES)))
    return warehouse.read(tables.SEARCH_COUNTS)


def show_table(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Read a table as of the last committed run."""
    return Warehouse(spark, output).read(tables.get_table(table))


def find_sales(
    spark: SparkSession,
    output: str,
    search: str | None = None,
    item_id: str | None = None,
) -> DataFrame:
    """Filter sales by search text (with whitespace normalised), by item id, or by both."""
    sales = Warehouse(spark, output).read(tables.SALES)
    if search is not None:
        sales = sales.filter(col("search_query") == search_key(lit(search)))
    return sales if item_id is None else sales.filter(col("item_id") == item_id)


def compact_table(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Compact a table's appends and upserts into a single write to speed up reads."""
    return compact(Warehouse(spark, output), tables.get_table(table))


def compact(warehouse: Warehouse, table: Table) -> DataFrame:
    """Rewrite a table as evenly sized files in the table's sort order."""
    with warehouse.run(new_run_id("compact")) as run:
        return run.merge(table)


def list_obsolete(spark: SparkSession, output: str) -> DataFrame:
    """List the directories that no table references, for a retention policy to delete."""
    locations = Warehouse(spark, output).obsolete([*tables.ALL, HITS_EXPORT])
    return spark.tvf.explode(lit(locations).cast("array<string>")).toDF("location")


def lay_out_sales(spark: SparkSession, output: str) -> DataFrame:
    """Write a copy of the sales table partitioned by month and sorted by item id.

    A filter on `sale_month` then scans one partition, and an item lookup one file per month, most
    of which are skipped by their Bloom filters. The copy is committed only if its control totals
    match those of the source table. Returns the control totals.
    """
    warehouse = Warehouse(spark, output)
    with warehouse.run(new_run_id("layout")) as run:
        sales = warehouse.read(tables.SALES).withColumn("sale_month", sale_month())
        partitioned_sales = run.replace(
            tables.SALES_BY_MONTH, tables.SALES_BY_MONTH.clustered(sales)
        )
        totals = compute_monthly_control_totals(partitioned_sales)
        combined_totals = totals.unionByName(compute_monthly_control_totals(sales))
        mismatch = (
            combined_totals.groupBy(*totals.columns)
            .count()
            .filter("count != 2")
            .first()
        )
        if mismatch:
            raise ReconciliationError(
                f"the copy differs in month {mismatch.sale_month}"
            )
        return totals
