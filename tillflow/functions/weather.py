"""Weather payload parsing.

Saved weather replies are JSON objects, but some were saved as Python
literal text (single quotes, ``None``, ``True``).  Such text is parsed,
never evaluated: a small Arrow-batched helper turns every reply that is a
JSON object or a Python literal dict into JSON text, and the typed fields
are then read in the JVM with ``from_json`` against an explicit schema.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillflow.schemas import WEATHER


def _payload_udf():
    """Build the reply-to-JSON pandas UDF from nested functions.

    Nested functions are shipped to the Python workers by value, so the
    workers need only pandas and the standard library, not this package.
    """
    import ast
    import json

    def as_json_object(text):
        """JSON text of a reply that is a JSON or Python-literal dict, else None.

        Replies nested too deeply to parse count as unreadable.  Characters
        that are no valid text by themselves stay escaped.
        """
        try:
            value = json.loads(text)
        except RecursionError:
            return None
        except ValueError:
            stripped = text.strip()
            if not stripped.startswith("{"):
                return None
            try:
                value = ast.literal_eval(stripped)
            except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
                return None
            if not isinstance(value, dict):
                return None
            try:
                return json.dumps(value)
            except (TypeError, ValueError, RecursionError):
                return None
        return text if isinstance(value, dict) else None

    def payloads_to_json(payloads: pd.Series) -> pd.Series:
        """Vectorized: reply text as JSON object text, or null when it is not a dict."""
        return payloads.map(as_json_object, na_action="ignore").astype(object).where(payloads.notna(), None)

    # Marked non-deterministic only so that Catalyst evaluates it once per
    # row: a deterministic UDF would be copied into filters pushed below it
    # and run in Python a second time.
    return F.pandas_udf(payloads_to_json, StringType()).asNondeterministic()


payload_to_json = _payload_udf()


def parse_payload(payload: Column | str) -> Column:
    """Typed weather document of a reply, null when the reply is not a dict."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(payload_to_json(c), WEATHER)


def main_weather(doc: Column | str) -> Column:
    """Condition name of the first ``weather`` element; null if the list is empty or missing."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.get(d.getField("weather"), 0).getField("main")
