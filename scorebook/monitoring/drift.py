"""Schema drift monitoring: profile the fields and types actually present in the landed JSON."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.json_documents import parse_object
from scorebook.session import DOCUMENT_READ_CONF, default_settings
from scorebook.storage import materialize_with_metrics

_FILE_COLUMNS = ("file_path", "execution_date")
_LEVELS_PER_PASS = 6

# Check for objects and arrays first, because schema_of_variant would traverse all their contents.
_JSON_TYPE_SQL = """
    CASE
        WHEN try_variant_get(value, '$', 'struct<_: variant>') IS NOT NULL THEN 'object'
        WHEN try_variant_get(value, '$[0]') IS NOT NULL THEN 'array'
        ELSE decode(
            left(schema_of_variant(value), 4),
            'ARRA', 'array', 'STRI', 'string', 'BOOL', 'boolean', 'VOID', 'null', 'number'
        )
    END
"""


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Return counts and first and last dates per path and type in files that are JSON objects.

    Each pass flattens several nesting levels without a shuffle. Deeper values go to the next pass.
    """
    date_sql = "variant_get(document, '$.execution_date')"
    pending = (
        parse_object(files, "content")
        .filter(F.isnotnull("document"))
        .selectExpr(
            "file_path",
            f"if(schema_of_variant({date_sql}) = 'STRING', string({date_sql}), NULL) AS execution_date",
            "string(NULL) AS json_path",
            "1L AS copies",
            "document AS container",
        )
    )
    pass_counts = []
    while True:
        nodes = pending.withColumn("json_type", F.lit(None).cast("string"))
        for _ in range(_LEVELS_PER_PASS):
            nodes = _explode_containers(nodes)
        nested_json = F.to_json("container").alias("deeper")
        grouped = nodes.groupBy(*_FILE_COLUMNS, "json_path", "json_type", nested_json)
        with default_settings(files.sparkSession, DOCUMENT_READ_CONF):
            counts_per_file, metrics = materialize_with_metrics(
                grouped.agg(F.sum("copies").alias("copies")), deeper=F.count("deeper")
            )
        pass_counts.append(counts_per_file.filter(F.isnotnull("json_type")))
        if not metrics["deeper"]:
            break
        pending = counts_per_file.filter(F.isnotnull("deeper")).selectExpr(
            *_FILE_COLUMNS, "json_path", "copies", "parse_json(deeper) AS container"
        )
    return (
        reduce(DataFrame.unionByName, pass_counts)
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("copies").alias("occurrences"),
            F.count_distinct("file_path").alias("files"),
            F.min("execution_date").alias("first_date"),
            F.max("execution_date").alias("last_date"),
        )
    )


def _explode_containers(nodes: DataFrame) -> DataFrame:
    """Keep every input row and add a row for each direct child of an unexploded object or array."""
    duplicated = nodes.selectExpr(
        "*",
        "explode(if(container IS NULL, array(false), array(false, true))) AS inside",
    ).withColumn("container", F.expr("if(inside, container, NULL)"))
    children = nodes.sparkSession.tvf.variant_explode_outer(F.col("container").outer())
    child_path_sql = (
        "if(key IS NULL, concat(json_path, '[]'), concat_ws('.', json_path, key))"
    )
    return (
        duplicated.lateralJoin(children)
        .filter("NOT inside OR pos IS NOT NULL")
        .selectExpr(
            *_FILE_COLUMNS,
            "copies",
            f"if(inside, {child_path_sql}, json_path) AS json_path",
            f"if(inside, {_JSON_TYPE_SQL}, json_type) AS json_type",
            "value",
        )
        .withColumn(
            "container", F.expr("if(json_type IN ('object', 'array'), value, NULL)")
        )
        .drop("value")
    )
