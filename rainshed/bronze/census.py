"""Profile the fields and JSON types in schemaless Bronze documents."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline

from rainshed.functions.jsontext import is_json

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_COUNT_TYPE = pa.struct(
    {"json_path": pa.string(), "json_type": pa.string(), "n": pa.int64()}
)


def profile_payload_schema(snapshots: DataFrame) -> DataFrame:
    """Return occurrence and snapshot counts and first and last run stamps per JSON path and type.

    Documents can be nested to any depth. A UDF traverses each one in a single pass, whereas
    flattening with column functions would materialize all values again at every level.
    """

    def iter_path_types(body: str) -> Iterator[tuple[str, str]]:
        payload = json.loads(body, parse_int=float)
        stack = [("$", payload)]
        if isinstance(payload, dict) and "_metadata" in payload:
            stack = [("$", payload["data"])] if "data" in payload else []
        while stack:
            path, value = stack.pop()
            yield path, _JSON_TYPES[type(value)]
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]

    def count_path_types(body: pa.Scalar) -> list[tuple[bytes, str, int]]:
        counts = Counter(iter_path_types(body.as_py())).items()
        return [
            (path.encode(errors="replace"), json_type, n)
            for (path, json_type), n in counts
        ]

    @arrow_udf("array<struct<json_path string, json_type string, n bigint>>")
    def count_path_types_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(count_path_types, bodies), pa.list_(_PATH_COUNT_TYPE), size=len(bodies)
        )

    valid_snapshots = snapshots.filter(is_json(col("body")))
    return (
        valid_snapshots.select("run_stamp", inline(count_path_types_udf("body")))
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("n").alias("occurrences"),
            count("*").alias("snapshots"),
            F.min("run_stamp").alias("first_stamp"),
            F.max("run_stamp").alias("last_stamp"),
        )
    )
