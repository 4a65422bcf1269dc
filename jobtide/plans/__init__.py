"""Ready-made batch jobs.

Each takes a session and a folder of input tables, and returns a DataFrame. Jobs that write tables
also take an ``output_dir``, the root of a :class:`jobtide.sources.store.TableStore`.
"""

from importlib.resources import files


def get_equivalent_sql(job_name: str) -> str:
    """Return DuckDB SQL that reproduces a job's result from its inputs, for cross-checking."""
    return (
        files(__name__).joinpath("sql", f"{job_name}.sql").read_text(encoding="utf-8")
    )
