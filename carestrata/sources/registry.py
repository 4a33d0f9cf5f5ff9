"""Registry of data sources, with their formats and dated path templates."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, substring

from carestrata.filesystem import FileSystem
from carestrata.sources.tables import load_table

# Supported source formats, and the placeholder for the run date in a path template.
KNOWN_FORMATS = ("csv", "json", "fhir_json")
DATE_PLACEHOLDER = "{{ ds }}"


def require_known_format(source_format: str) -> None:
    if source_format not in KNOWN_FORMATS:
        raise ValueError(
            f"Unknown format: {source_format}. Known are {', '.join(KNOWN_FORMATS)}"
        )


@dataclass(frozen=True)
class Source:
    """A registered source. ``path_template`` points to a folder or a file."""

    name: str
    format: str
    path_template: str
    schema_check: bool = False
    partition_by: str | None = None

    def path_for(self, run_date: date) -> str:
        return self.path_template.replace(DATE_PLACEHOLDER, run_date.isoformat())

    def owns(self, file_path: Column, run_date: Column) -> Column:
        """Check whether ``file_path`` starts with the path template rendered for ``run_date``."""
        rendered_path = replace(
            lit(self.path_template), lit(DATE_PLACEHOLDER), run_date.cast("string")
        )
        return file_path.startswith(rendered_path)

    @property
    def is_dated(self) -> bool:
        return DATE_PLACEHOLDER in self.path_template

    @property
    def fixed_prefix(self) -> str:
        """The static part of the path template, before the first date placeholder."""
        return self.path_template.partition(DATE_PLACEHOLDER)[0]

    def date_in(self, file_path: Column) -> Column:
        """Extract the date at the template's first placeholder position in ``file_path``, or null if there is none."""
        return substring(
            file_path, len(self.fixed_prefix) + 1, len("yyyy-MM-dd")
        ).try_cast("date")


def registry_from_table(spark: SparkSession, data_dir: str) -> list[Source]:
    """Load sources from ``source_registry``, sorted by name. This config table doesn't grow, so collecting is safe."""
    rows = load_table(spark, data_dir, "source_registry").collect()
    return [
        Source(
            row.source_name,
            row.source_format,
            row.path_template,
            bool(row.schema_check),
            row.partition_by,
        )
        for row in sorted(rows, key=lambda row: row.source_name)
    ]


def registry_from_file(spark: SparkSession, path: str) -> list[Source]:
    """Load sources from the ``sources`` list in a JSON or YAML file."""
    text = FileSystem(spark).read_text(path)
    if path.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                "A YAML registry needs PyYAML; a JSON registry needs nothing"
            ) from error
        config = yaml.safe_load(text)
    else:
        config = json.loads(text)
    return [
        Source(
            item["name"],
            item["format"],
            item["path"],
            bool(item.get("schema_check")),
            item.get("partition_by"),
        )
        for item in config["sources"]
    ]
