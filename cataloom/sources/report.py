"""Write the quality report as JSON, with the nine missing-value counts nested under ``missing_fields``."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import comma_join
from cataloom.record import CHECKED_COLUMNS
from cataloom.sources.tables import save_json


def save_report(report: DataFrame, path: str) -> DataFrame:
    """Overwrite the report at ``path``, then read it back and return it with its original flat schema."""
    nested_names = {f"missing_{name}": name for name in CHECKED_COLUMNS}
    missing_fields = comma_join(
        f"{flat_name} AS {name}" for flat_name, name in nested_names.items()
    )
    nested_df = report.selectExpr(
        f"* EXCEPT ({comma_join(nested_names)})",
        f"struct({missing_fields}) AS missing_fields",
    )
    save_json(nested_df, path)
    return report.sparkSession.read.json(path, nested_df.schema).selectExpr(
        *(
            (
                f"missing_fields.{nested_names[name]} AS {name}"
                if name in nested_names
                else name
            )
            for name in report.columns
        )
    )
