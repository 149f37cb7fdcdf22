"""Functions that Spark runs inside Python workers (``mapInArrow``).

The package is registered with cloudpickle to be shipped by value, so
workers need no installed copy of it: the closures below carry the scanner
and decoder code with them.
"""

from __future__ import annotations

import sys

import pyarrow as pa

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
except Exception:  # older cloudpickle: fall back to workers importing the package
    pass

from docharvest.operators.html_scan import scan_links, scan_listings
from docharvest.operators.mime import MIME_ARROW_FIELDS, decode_raw_message

# Listings sent back at a time; each holds the text of its cells several times.
OUTPUT_BATCH_ROWS = 256
# Long listings are sent back sooner: once they hold this many characters.
OUTPUT_BATCH_CHARS = 4 << 20


def _text_size(listing: dict) -> int:
    """Characters in a listing's text and in what its tables and divs repeat of it."""
    return len(listing["text"]) + sum(len(part["text"]) for name in ("tables", "divs") for part in listing[name])


def listing_batches(schema: pa.Schema):
    """A ``mapInArrow`` function: batches of pages (``html`` plus carried
    columns) to batches of listing rows with the carried values repeated."""

    def run(batches):
        names = schema.names
        out, chars = {n: [] for n in names}, 0
        for batch in batches:
            carried = [n for n in batch.schema.names if n != "html"]
            carried_values = [batch.column(n).to_pylist() for n in carried]
            listing_names = [n for n in names if n not in carried]
            for row, html in enumerate(batch.column("html")):
                if not html.is_valid:
                    continue
                for listing in scan_listings(html.as_py()):
                    for n, values in zip(carried, carried_values):
                        out[n].append(values[row])
                    for n in listing_names:
                        out[n].append(listing[n])
                    chars += _text_size(listing)
                    if len(out[names[0]]) >= OUTPUT_BATCH_ROWS or chars >= OUTPUT_BATCH_CHARS:
                        yield pa.RecordBatch.from_pydict(out, schema=schema)
                        out, chars = {n: [] for n in names}, 0
        if out[names[0]]:
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def link_batches(schema: pa.Schema, extra_class):
    """A ``mapInArrow`` function: one output row per page with its links."""

    def run(batches):
        names = schema.names
        for batch in batches:
            carried = [n for n in batch.schema.names if n != "html"]
            out = {n: batch.column(n).to_pylist() for n in carried}
            out["links"] = [
                scan_links(html.as_py(), extra_class) if html.is_valid else None
                for html in batch.column("html")
            ]
            yield pa.RecordBatch.from_pydict({n: out[n] for n in names}, schema=schema)

    return run


def mime_batches(columns, sender=None):
    """A ``mapInArrow`` function: ``raw`` messages to the decoded ``columns``.

    Bodies and anchors are read only if a column needs them, and only in mail
    from ``sender`` if that is given.
    """
    wanted = [(i, name, kind) for i, (name, kind) in enumerate(MIME_ARROW_FIELDS) if name in columns]
    with_parts = "body_html" in columns or "hrefs" in columns

    def run(batches):
        for batch in batches:
            decoded = [decode_raw_message(r.as_py(), with_parts, sender) for r in batch.column("raw")]
            carried = batch.drop_columns(["raw"])
            new = [pa.array([d[i] for d in decoded], kind) for i, _, kind in wanted]
            yield pa.RecordBatch.from_arrays(carried.columns + new, carried.schema.names + [name for _, name, _ in wanted])

    return run
