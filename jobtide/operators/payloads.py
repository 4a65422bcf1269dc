"""The privacy boundary: contact data removal, validation and hashing of JSON payloads.

Each transformation parses the ``payload`` column once, without a shuffle. A rejected payload gets
a ``reject_reason``, and none of its content appears in the output.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from jobtide.functions import strict_json as J
from jobtide.functions.expressions import first_match, aliased_columns

# Top-level keys that hold personal data. They are matched case-sensitively.
PRIVATE_KEYS = ("contactList",)


def hash_payload(canonical_text: str) -> str:
    """Build SQL for the lower-case hex SHA-256 of a payload's canonical text."""
    return f"sha2({canonical_text}, 256)"


def minimise_payloads(
    rows: DataFrame, private_keys: Collection[str] = PRIVATE_KEYS
) -> DataFrame:
    """Replace each payload with its canonical text, removing the private top-level keys.

    Keys are removed first, so their values cannot cause a rejection. The reject reasons are
    ``invalid_json``, ``not_object`` and ``non_finite``.
    """
    return _canonicalise_payloads(rows, removed=private_keys, refused=())


def canonicalise_payloads(
    rows: DataFrame, private_keys: Collection[str] = PRIVATE_KEYS
) -> DataFrame:
    """Replace each payload, which should already be minimised, with its canonical text.

    No keys are removed: a payload that still has a private key is rejected as ``not_minimised``.
    """
    return _canonicalise_payloads(rows, removed=(), refused=private_keys)


def validate_payloads(
    rows: DataFrame, private_keys: Collection[str] = PRIVATE_KEYS
) -> DataFrame:
    """Replace the ``payload`` column with ``reject_reason``, which is null for valid payloads."""
    return canonicalise_payloads(rows, private_keys).drop("payload")


def hash_payloads(
    rows: DataFrame, private_keys: Collection[str] = PRIVATE_KEYS
) -> DataFrame:
    """Canonicalise minimised payloads and add their ``payload_hash``."""
    return _with_hash(canonicalise_payloads(rows, private_keys))


def prepare_payloads(
    rows: DataFrame, private_keys: Collection[str] = PRIVATE_KEYS
) -> DataFrame:
    """Minimise, validate and hash raw payloads. Contact data never affects the hash."""
    return _with_hash(minimise_payloads(rows, private_keys))


def _canonicalise_payloads(
    rows: DataFrame, removed: Collection[str], refused: Collection[str]
) -> DataFrame:
    payload_spec = J.record(
        kind=J.kind(),
        is_private=J.has_any_key(refused),
        canonical=J.canonical_object(without=removed),
    )
    reject_conditions = {
        "invalid_json": "_json.kind IS NULL",
        "not_minimised": "_json.is_private",
    }
    other_cols = [column for column in rows.columns if column != "payload"]
    return rows.withColumn("_json", J.read_json("payload", payload_spec)).select(
        *other_cols,
        *aliased_columns(
            payload="IF(_json.is_private, NULL, _json.canonical.text)",
            reject_reason=first_match(
                reject_conditions, otherwise="_json.canonical.error"
            ),
        ),
    )


def _with_hash(canonical: DataFrame) -> DataFrame:
    *other_cols, reject_reason = canonical.columns
    return canonical.select(
        *other_cols,
        *aliased_columns(payload_hash=hash_payload("payload")),
        reject_reason,
    )
