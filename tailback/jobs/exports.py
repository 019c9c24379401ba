"""Export facts as files for downstream systems."""

from pyspark.sql import DataFrame

from tailback.operators import summaries
from tailback.session import setting
from tailback.sources.json_records import rows_to_json
from tailback.storage.table import Table

_LONG_FORM_SPLIT_SIZE = "16m"


def export_json(facts: DataFrame, path: str) -> str:
    """Overwrite the export under ``path`` with one JSON line per fact; return the output folder.

    The previous export stays intact for in-flight readers until the new one is complete.
    """
    export = Table(facts.sparkSession, path, file_format="text")
    export.replace(rows_to_json(facts))
    return export.version().parts[0].path


def replace_long_facts(facts: DataFrame, target: Table) -> None:
    """Overwrite ``target`` with the facts unpivoted to one row per hour of the day.

    Unpivoting multiplies the row count by 24, so the input split size is reduced.
    """
    with setting(
        facts.sparkSession, "spark.sql.files.maxPartitionBytes", _LONG_FORM_SPLIT_SIZE
    ):
        target.replace(summaries.unpivot_hours(facts, "impact_factor"))
