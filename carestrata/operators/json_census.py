"""Profile the fields of JSON documents with an unknown schema.

Spark expressions can't traverse a tree of unknown depth in a single pass, so the
traversal runs in Python on Arrow batches. Each batch emits only aggregated counts.
"""

import json
import re
from collections.abc import Iterator
from itertools import repeat
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

# Objects are decoded as tuples of key-value pairs to preserve the values of duplicate keys.
_JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_fields(documents_df: DataFrame, json_col: str) -> DataFrame:
    """Count values and documents for each field ``path`` and ``json_type``.

    Paths look like ``$.entry[].resource.name``. ``mixed`` flags paths with more than one non-null type.
    Documents that aren't a single valid JSON object are skipped.
    """

    # Nested functions are pickled by value, so this package doesn't need to be installed on the executors.
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} isn't JSON")

    def decode_iteratively(decoder: json.JSONDecoder, text: str) -> object:
        """Decode one container at a time without recursion, using placeholders for nested containers."""
        stack = [([], [])]
        for token in re.findall(
            r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.', text, re.DOTALL
        ):
            if token in "[{":
                stack.append(([], []))
            stack[-1][0].append(token)
            if token in "]}" and len(stack) > 1:
                tokens, containers = stack.pop()
                shallow, children = decoder.decode("".join(tokens)), iter(containers)
                members = (
                    shallow if type(shallow) is tuple else zip(repeat(None), shallow)
                )
                resolved = [
                    (name, next(children) if type(value) is list else value)
                    for name, value in members
                ]
                stack[-1][0].append("[]")
                stack[-1][1].append(
                    tuple(resolved)
                    if type(shallow) is tuple
                    else [value for _, value in resolved]
                )
        [(tokens, containers)] = stack
        return containers[0] if decoder.decode("".join(tokens)) == [] else None

    def decode(decoder: json.JSONDecoder, text: str) -> object:
        try:
            return decoder.decode(text)
        except RecursionError:
            return decode_iteratively(decoder, text)

    def parse_objects(texts: pa.Array) -> Iterator[tuple]:
        decoder = json.JSONDecoder(
            object_pairs_hook=tuple, parse_int=float, parse_constant=reject_constant
        )
        for text in texts.drop_null().to_pylist():
            try:
                root = decode(decoder, text)
            except ValueError:
                continue
            if type(root) is tuple:
                yield root

    def compute_field_stats(
        roots: Iterator[tuple],
    ) -> dict[tuple[str, type], SimpleNamespace]:
        """Count values and files by path and type. Nodes cache their children to avoid rebuilding paths per value."""
        stats = {}
        root_node = SimpleNamespace(path="$", inner={})
        for file_index, root in enumerate(roots):
            queue = [(root_node, root)]
            for parent, members in queue:
                for name, value in members:
                    value_type = type(value)
                    if (node := parent.inner.get((name, value_type))) is None:
                        path = (
                            parent.path
                            + ("[]" if name is None else f".{name}")
                            .encode(errors="replace")
                            .decode()
                        )
                        new_node = SimpleNamespace(
                            path=path, inner={}, values=0, files=0, last_file=None
                        )
                        node = parent.inner[name, value_type] = stats.setdefault(
                            (path, value_type), new_node
                        )
                    node.values += 1
                    if node.last_file != file_index:
                        node.files, node.last_file = node.files + 1, file_index
                    if value_type is tuple:
                        queue.append((node, value))
                    elif value_type is list:
                        queue.append((node, zip(repeat(None), value)))
        return stats

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                {
                    "path": path,
                    "json_type": _JSON_TYPES[value_type],
                    "values": node.values,
                    "files": node.files,
                }
                for (path, value_type), node in compute_field_stats(
                    parse_objects(batch[0])
                ).items()
            ]
            if counts:
                yield pa.RecordBatch.from_pylist(counts)

    non_null_type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("path")
    )
    return (
        documents_df.select(json_col)
        .mapInArrow(
            count_fields, "path string, json_type string, `values` bigint, files bigint"
        )
        .groupBy("path", "json_type")
        .agg(F.sum("values").alias("value_count"), F.sum("files").alias("file_count"))
        .withColumn("mixed", non_null_type_count > 1)
    )
