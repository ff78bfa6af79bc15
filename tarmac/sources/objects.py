"""JSON objects in a store location, read as one table.

Each object (file) holds one JSON record or JSON Lines.  A declared schema gives a single
pass and a stable result; without one the schema is inferred (an extra pass) and unknown
keys pass through as columns.  Records that do not parse are kept in ``_corrupt_record``
instead of failing the read.  Store-specific settings (``fs.s3a.*`` and the like) belong
to the session or are passed as ``options``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def read_json_objects(spark: SparkSession, location: str, schema: T.StructType | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Read every JSON object under ``location`` (recursively) as one table."""
    r = (spark.read.option("recursiveFileLookup", "true").option("mode", "PERMISSIVE")
         .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).option("multiLine", "false"))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    if schema is not None:
        if CORRUPT_COLUMN not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        r = r.schema(schema)
    return r.json(location)
