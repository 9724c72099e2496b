"""Detect and redact personal data (PII). Each operation is a single pass with no shuffle.

See `personal_spans` for the detection rules. Each input row produces one output row regardless of its id.
Null or empty text has no spans, and empty input produces an empty result.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.personal_spans import SpanFinder
from shopsignal.llm.texts import select_id_and_text, flat_map_rows

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans` sorted by start, each with a `kind` and code point range [`start`, `end`)."""
    finder = SpanFinder()
    return flat_map_rows(
        select_id_and_text(documents),
        lambda doc_id, text: [(doc_id, finder.find(text))],
        _FINDINGS_SCHEMA,
    )


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`. Null text stays null."""
    finder = SpanFinder()

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            (finder.redact(text.as_py()) if text.is_valid else None for text in texts),
            pa.string(),
        )

    return documents.withColumn("text", redact(F.make_valid_utf8("text")))
