"""Column expressions: Python-compatible text cleaning (``text``), JVM-side
page facts such as titles and listing ids (``html``), and row helpers such
as UTC days, row digests and sender addresses (``rows``)."""
