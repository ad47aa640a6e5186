"""Record and validate the settings that a checkpoint was created with.

Spark resumes from any state with a compatible schema. Changing the window size would silently mix
windows of two sizes, and changing the lateness would silently keep the old watermark. A settings
stamp in the checkpoint directory lets us reject such a restart before anything is written.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from homefeed import storage

# Maps setting names to JSON-serializable values.
SettingsStamp = Mapping[str, object]

_STAMP_FILE = "settings.json"
_RECOVERY_HINT = "Rebuild into a new output, under a new checkpoint folder."


class CheckpointMismatch(ValueError):
    """Raised when a checkpoint or output was created with different or unknown settings."""


def validate_stamp(
    spark: SparkSession, checkpoint: str, expected: SettingsStamp | None
) -> bool:
    """Return whether `checkpoint` has been used before.

    Raises `CheckpointMismatch` if it has and its stamp does not match `expected`.
    """
    stored, expected = (
        storage.read_record(spark, f"{checkpoint}/{_STAMP_FILE}") or {},
        expected or {},
    )
    if not stored and not storage.has_files(spark, f"{checkpoint}/offsets"):
        return False
    if expected and not stored:
        raise CheckpointMismatch(
            f"{checkpoint} was made with unknown settings. {_RECOVERY_HINT}"
        )
    differences = [
        f"{name} {stored.get(name)}, not {expected.get(name)}"
        for name in {**stored, **expected}
        if stored.get(name) != expected.get(name)
    ]
    if differences:
        raise CheckpointMismatch(
            f"{checkpoint} was made with {'; '.join(differences)}. {_RECOVERY_HINT}"
        )
    return True


def write_stamp(spark: SparkSession, checkpoint: str, stamp: SettingsStamp) -> None:
    """Write the settings stamp to a new checkpoint. Call this before starting the query."""
    storage.write_record(spark, f"{checkpoint}/{_STAMP_FILE}", dict(stamp))
