"""L2 normalisation of embeddings, so that dot products equal cosine similarities."""

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.functions import vectors
from picmill.operators.records import filter_valid_embeddings


def normalize_embeddings(records: DataFrame) -> DataFrame:
    """Filter to rows with a valid embedding and add ``norm`` and ``unit_embedding`` columns."""
    dense = filter_valid_embeddings(records).withColumn(
        "_dense", array_to_vector(F.col("embedding"))
    )
    normalized = Normalizer(inputCol="_dense", outputCol="_unit").transform(dense)
    columns = {
        "norm": vectors.norm("embedding"),
        "unit_embedding": vector_to_array(F.col("_unit")),
    }
    return normalized.withColumns(columns).drop("_dense", "_unit")
