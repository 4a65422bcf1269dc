"""Input table definitions. Schemas are declared explicitly, never inferred."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from jobtide.sources.store import Snapshot

_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampType()
_STRING_ARRAY = ArrayType(_STRING)
_VECTOR = ArrayType(FloatType())
_CLAIM = StructType(
    [StructField(name, _STRING) for name in ("source_job_id", "field", "value")]
)


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table, stored in a data directory as the file or directory ``<name>.parquet``.

    Parquet enforces neither ``required`` nor ``unique``; the constraint checks validate them.
    """

    name: str
    columns: dict[str, DataType]
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [
                StructField(name, data_type, nullable=name not in self.required)
                for name, data_type in self.columns.items()
            ]
        )

    @property
    def id_column(self) -> str:
        """The first column, used as the row ID and as the ordering key of a streamed table."""
        return next(iter(self.columns))

    @property
    def file_name(self) -> str:
        """The table's file or directory name within a data directory."""
        return f"{self.name}.parquet"

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.file_name}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``, which may also be the root of a table store."""
        snapshot = Snapshot(spark, data_dir)
        if self.name in snapshot.table_names:
            return snapshot.read(self.name).select(*self.columns)
        return self.load(spark, self.path(data_dir))

    def parts(self, spark: SparkSession, data_dir: str) -> list[DataFrame]:
        """Like :meth:`read` for an append-only table, with one DataFrame per bucketed directory."""
        snapshot = Snapshot(spark, data_dir)
        if self.name in snapshot.table_names:
            return snapshot.parts(self.name)
        return [self.load(spark, self.path(data_dir))]

    def load(
        self,
        spark: SparkSession,
        path: str | list[str],
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read Parquet, ORC or JSON Lines files from ``path`` using this table's schema."""
        return spark.read.load(path, file_format, self.schema, **options)

    def stream(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read ``folder`` as a streaming file source using this table's schema."""
        return spark.readStream.load(folder, file_format, self.schema, **options)


FEED_PAGES = Table(
    "feed_pages",
    {
        "page_seq": _LONG,
        "feed_name": _STRING,
        "feed_url": _STRING,
        "request_url": _STRING,
        "status_code": _INT,
        "body": _STRING,
        "etag": _STRING,
        "last_modified": _STRING,
        "fetched_at": _TIMESTAMP,
    },
    required=("page_seq", "feed_name", "feed_url", "fetched_at"),
)

DELIVERIES = Table(
    "deliveries",
    {
        "arrival_seq": _LONG,
        "run_id": _LONG,
        "source_event_id": _STRING,
        "source_job_id": _STRING,
        "feed_page_id": _STRING,
        "source_status": _STRING,
        "source_updated_at": _TIMESTAMP,
        "received_at": _TIMESTAMP,
        "payload": _STRING,
    },
    required=("arrival_seq", "received_at"),
)

INGEST_RUNS = Table(
    "ingest_runs",
    {
        "run_id": _LONG,
        "started_at": _TIMESTAMP,
        "completed_at": _TIMESTAMP,
        "run_status": _STRING,
        "error_message": _STRING,
    },
    required=("run_id", "started_at", "run_status"),
    unique=("run_id",),
)

FEED_EVENTS = Table(
    "feed_events",
    {
        "event_id": _LONG,
        "source_event_id": _STRING,
        "source_job_id": _STRING,
        "feed_page_id": _STRING,
        "source_status": _STRING,
        "source_updated_at": _TIMESTAMP,
        "ingested_at": _TIMESTAMP,
        "payload_hash": _STRING,
        "payload": _STRING,
        "contact_data_removed": _BOOLEAN,
    },
    required=(
        "event_id",
        "source_event_id",
        "source_job_id",
        "ingested_at",
        "payload_hash",
        "payload",
        "contact_data_removed",
    ),
    unique=("event_id", "source_event_id"),
)

CURRENT_ADS = Table(
    "current_ads",
    {
        "source_job_id": _STRING,
        "latest_event_id": _LONG,
        "source_status": _STRING,
        "source_updated_at": _TIMESTAMP,
        "first_seen_at": _TIMESTAMP,
        "last_seen_at": _TIMESTAMP,
        "current_payload": _STRING,
    },
    required=(
        "source_job_id",
        "latest_event_id",
        "source_status",
        "first_seen_at",
        "last_seen_at",
        "current_payload",
    ),
    unique=("source_job_id",),
)

STATE_REQUESTS = Table(
    "state_requests",
    {"request_seq": _LONG, "source_job_id": _STRING, "candidate_event_id": _LONG},
    required=("request_seq", "source_job_id", "candidate_event_id"),
    unique=("request_seq",),
)

FEED_PROGRESS = Table(
    "feed_progress",
    {
        "feed_name": _STRING,
        "next_url": _STRING,
        "etag": _STRING,
        "last_modified": _STRING,
        "last_successful_poll_at": _TIMESTAMP,
        "last_event_source_time": _TIMESTAMP,
        "updated_at": _TIMESTAMP,
    },
    required=("feed_name", "updated_at"),
    unique=("feed_name",),
)

JOB_ADS = Table(
    "job_ads",
    {
        "job_id": _LONG,
        "title": _STRING,
        "employer": _STRING,
        "city": _STRING,
        "role_family": _STRING,
        "working_language": _STRING,
        "skills": _STRING_ARRAY,
        "publication_date": _DATE,
        "active_status": _BOOLEAN,
    },
    required=(
        "job_id",
        "title",
        "employer",
        "role_family",
        "working_language",
        "skills",
        "publication_date",
        "active_status",
    ),
    unique=("job_id",),
)

SKILL_CATALOG = Table(
    "skill_catalog",
    {
        "skill_id": _LONG,
        "canonical_skill_name": _STRING,
        "skill_category": _STRING,
        "aliases": _STRING_ARRAY,
    },
    required=("skill_id", "canonical_skill_name"),
    unique=("skill_id",),
)

KNOWN_SKILLS = replace(SKILL_CATALOG, name="known_skills")

AD_LABELS = Table(
    "ad_labels",
    {
        "label_id": _LONG,
        "source_job_id": _STRING,
        "role_family": _STRING,
        "experience_level": _STRING,
        "working_language": _STRING,
        "held_out": _BOOLEAN,
    },
    required=("label_id", "source_job_id", "held_out"),
    unique=("label_id",),
)

AD_VECTORS = Table(
    "ad_vectors",
    {"source_job_id": _STRING, "embedding": _VECTOR},
    required=("source_job_id",),
    unique=("source_job_id",),
)

SEARCH_QUESTIONS = Table(
    "search_questions",
    {
        "question_id": _LONG,
        "question_text": _STRING,
        "source_job_id": _STRING,
        "employer": _STRING,
        "municipality": _STRING,
        "keyword": _STRING,
        "working_language": _STRING,
        "skill": _STRING,
        "role_family": _STRING,
        "embedding": _VECTOR,
    },
    required=("question_id", "question_text"),
    unique=("question_id",),
)

MARKET_QUESTIONS = replace(
    SEARCH_QUESTIONS,
    name="market_questions",
    columns={
        **SEARCH_QUESTIONS.columns,
        "experience_level": _STRING,
        "question_kind": _STRING,
        "group_by": _STRING,
        "top_n": _INT,
    },
)

DRAFT_ANSWERS = Table(
    "draft_answers",
    {"answer_id": _LONG, "question_id": _LONG, "claims": ArrayType(_CLAIM)},
    required=("answer_id", "question_id"),
    unique=("answer_id",),
)
