"""DataFrame operators the jobs are built from.

``html_scan`` and ``mime`` are the per-page and per-message Python helpers
that run inside ``mapInArrow`` (``python_tasks``); everything else builds
native Spark expressions and plans: page filters and listing explode
(``pages``), the 70-field layout (``fields``), records (``records``), mail
decoding and token links (``mail``), skew-safe numbering (``ranking``) and
history building blocks (``history``).
"""
