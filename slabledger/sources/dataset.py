"""Input dataset for the named queries: a directory with one Parquet table per feed and core table."""

from pyspark.sql import DataFrame, SparkSession

from slabledger.session import create_scratch_path
from slabledger.sources import files, tables
from slabledger.sources.feeds import Feed
from slabledger.sources.warehouse import Table, Warehouse

# Maps the three core warehouse tables to their names in a dataset.
STORE_NAMES = {
    tables.SALES.name: "stored_sales",
    tables.DOCUMENTS.name: "sale_documents",
    tables.POPULATION.name: "stored_population",
}


class Dataset:
    """Read-only access to the tables at `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def location(self, source: Feed | Table) -> str:
        """Return the path of a feed or table."""
        return f"{self.folder}/{STORE_NAMES.get(source.name, source.name)}.parquet"

    def read(self, source: Feed | Table) -> DataFrame:
        """Read a feed or table with its declared schema."""
        return self.spark.read.schema(source.schema).parquet(self.location(source))

    def trial_warehouse(self, *seed_tables: Table) -> Warehouse:
        """Create a scratch warehouse in the checkpoint directory, seeded with the given tables.

        Tables missing from the dataset start empty.
        """
        warehouse = Warehouse(self.spark, create_scratch_path(self.spark, "warehouse"))
        with warehouse.run("adopt") as run:
            for table in seed_tables:
                if files.exists(self.spark, self.location(table)):
                    run.adopt(table, self.location(table))
        return warehouse
