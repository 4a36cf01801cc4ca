"""Entity resolution for card ids, based on sales and on redirects in the population source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    max_by,
    when,
)

from slabledger.functions.grades import is_valid_card_id
from slabledger.functions.json_values import as_text
from slabledger.operators.graphs import connected_components, resolve_pointer_chains
from slabledger.plans.lookups import get_response_field, parse_responses

ID_COLUMNS = ["card_id", "gem_rate_id", "psa_spec_id", "universal_gem_rate_id"]


def cluster_identifiers(sales: DataFrame) -> DataFrame:
    """Cluster identifiers ('column:value') into connected components linked by shared sales."""
    identifiers = [
        when(is_valid_card_id(col(name)), concat(lit(f"{name}:"), name))
        for name in ID_COLUMNS
    ]
    # Linking each id to the sale's first id yields the same components as linking every pair.
    edges = sales.select(
        coalesce(*identifiers).alias("a"), explode(array(*identifiers)).alias("b")
    )
    components = connected_components(edges.filter(col("b").isNotNull()))
    return components.toDF("identifier", "cluster_id", "cluster_size")


def resolve_redirects(responses: DataFrame) -> DataFrame:
    """Follow the redirect chain to the final id for each requested id with a readable response."""
    returned_id = as_text(*get_response_field("gemrate_id"))
    target = when(
        (returned_id != "") & (returned_id != col("requested_id")), returned_id
    )
    pointers = (
        parse_responses(responses)
        .filter(col("entries").isNotNull())
        .groupBy(col("requested_id").alias("node"))
        .agg(max_by(target, "response_id").alias("target"))
    )
    paths = resolve_pointer_chains(pointers).toDF("requested_id", "final_id", "hops")
    return paths.withColumn("in_loop", col("final_id").isNull())
