"""Test helpers for building and querying small corpora. All texts are synthetic."""

import re
import string
import zlib
from random import Random

import duckdb

from crashlake.llm.corpus import SCHEMAS
from crashlake.sources.literal import create_local_df
from tests.support import get_physical_plan

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    """Lowercase ASCII letters and split on ASCII whitespace, matching the operators' word tokenization."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a reproducible text of ``num_words`` random words."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts (using the index as ID) or from ``(doc_id, text, ...)`` tuples."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    return create_local_df(
        spark,
        ((*row, None, None, None)[:5] for row in rows_with_ids),
        SCHEMAS["documents"],
    )


def with_conflicting_columns(frame):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "score kept keep_id group group_size key version line line_no n_words n_tokens failures topic probability "
        "sampled word n row digest bands ids host path rule verdict listed block held_out lang_pred draw class_id"
    )
    return frame.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in column_names.split())
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return all rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(query).fetchall()


def runs_python(frame):
    """Return whether the DataFrame's physical plan contains an operator that runs in Python."""
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(frame)))
