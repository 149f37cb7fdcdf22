"""Mailbox export jobs: decoded messages, login-token links, volumes.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``mail_messages.parquet`` (and ``agent_senders.parquet`` where agents are
involved).  Tokens are login credentials: the jobs return them as columns
and never log or print them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.rows import angle_address, sender_address, utc_date
from docharvest.functions.text import digits_to_long
from docharvest.operators.as_of import join_as_of
from docharvest.operators.mail import (
    DEFAULT_LOGIN_URL,
    DEFAULT_MAILBOX,
    DEFAULT_SENDER,
    MESSAGE_KEY,
    TOKEN_VALUE,
    decode_messages,
    filter_by_sender,
    first_token,
    latest_exports,
    number_messages,
    price_offers,
    raw_problem,
    with_token_link,
)
from docharvest.operators.partitioning import MESSAGES_PER_TASK, keep_one_per_key_in_scan, spread
from docharvest.session import ensure_checkpoint_dir, run_folder
from docharvest.sources.tables import read_agent_senders, read_listing_history, scan_messages, table_path


def _messages(spark: SparkSession, tables_dir: str, mailbox: str | None = None) -> DataFrame:
    return scan_messages(spark, table_path(tables_dir, "mail_messages"), mailbox)


def _agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_agent_senders(spark, table_path(tables_dir, "agent_senders"))


# Decoded columns the token jobs read, and those of jobs about senders, which
# parse no bodies.  Narrowing to them keeps the de-duplication shuffle small.
TOKEN_COLUMNS = ["decoded", "from_header", "date_header", "hrefs"]
SENDER_COLUMNS = ["decoded", "from_header"]


def decoded_latest(
    spark: SparkSession,
    tables_dir: str,
    keep=None,
    columns=TOKEN_COLUMNS,
    in_scan: bool = False,
    mailbox: str | None = None,
    sender: str | None = None,
) -> DataFrame:
    """Each message once (its latest export), with decoded headers and hrefs.

    By default every export is decoded and re-exports are reduced on the
    narrow decoded rows (``columns`` selects what is carried; all columns
    when None) with one partially aggregated ``max_by``.  With ``in_scan``
    the latest export is picked in the scan instead (a bounded, broadcast
    list of re-exported keys), so only those rows are decoded and nothing is
    shuffled; worth it when the decoded rows are wide (message bodies).

    ``mailbox`` narrows the scan.  With a ``sender``, all messages come back,
    but only the sender's have hrefs.
    """
    if keep is None:
        keep = ["mailbox", "msg_id", "received_at", "exported_at"]
    messages = _messages(spark, tables_dir, mailbox)
    if in_scan:
        latest, unique = keep_one_per_key_in_scan(messages, MESSAGE_KEY, order="exported_at")
    else:
        latest, unique = messages, False
    decoded = decode_messages(spread(latest, messages, MESSAGES_PER_TASK), keep=keep, columns=columns, sender=sender)
    return decoded if unique else latest_exports(decoded)


def token_links(
    spark: SparkSession,
    tables_dir: str,
    sender: str = DEFAULT_SENDER,
    base_url: str = DEFAULT_LOGIN_URL,
    mailbox: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Numbered messages from ``sender`` with their token and login link.

    Numbers count all messages of a mailbox, or those with ``label``, so they are
    given to the keys alone; bodies are parsed only in the sender's mail.
    """
    kept = filter_by_sender(decoded_latest(spark, tables_dir, mailbox=mailbox, sender=sender), sender)
    numbers = mailbox_message_numbers(spark, tables_dir, mailbox, label).toDF("_mailbox", "_msg_id", "msg_no")
    same = F.col("mailbox").eqNullSafe(F.col("_mailbox")) & F.col("msg_id").eqNullSafe(F.col("_msg_id"))
    return with_token_link(kept.join(numbers, same).drop("_mailbox", "_msg_id"), F.lit(base_url))


def mail_token_links(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER,
                     base_url: str = DEFAULT_LOGIN_URL, mailbox: str | None = None) -> DataFrame:
    """One dated login link per message from ``sender``, in one ``mailbox`` or all."""
    links = token_links(spark, tables_dir, sender, base_url, mailbox)
    return links.select("mailbox", "msg_id", "msg_no", "date_header", "token", "link")


def mailbox_token_links(
    spark: SparkSession, tables_dir: str, mailbox: str = DEFAULT_MAILBOX, label: str | None = None,
    sender: str = DEFAULT_SENDER, base_url: str = DEFAULT_LOGIN_URL,
) -> DataFrame:
    """The login links of one user's mailbox, of all its mail or of that with ``label``.

    A message's labels are those of its latest export; numbers count only the
    messages that are left.
    """
    links = token_links(spark, tables_dir, sender, base_url, mailbox, label)
    return links.select("mailbox", "msg_id", "msg_no", "date_header", "token", "link")


def token_link_freshness(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Hours since the newest earlier login link of the mailbox, for every message.

    Links expire, so a message that comes long after the last one tells that
    the stored link is of no use any more.
    """
    messages = latest_exports(_messages(spark, tables_dir).select(*MESSAGE_KEY, "received_at", "exported_at")).drop("exported_at")
    found = filter_by_sender(decoded_latest(spark, tables_dir, sender=sender), sender)
    links = found.where(first_token("hrefs").isNotNull()).groupBy("mailbox", "received_at").agg(F.min("msg_id").alias("msg_id"))
    joined = join_as_of(messages, links, ["mailbox"], "received_at", "received_at", strictly_before=True, name="link")
    seconds = (F.unix_micros("received_at") - F.unix_micros("link.received_at")) / 1e6
    return joined.select(
        *MESSAGE_KEY, "received_at", F.col("link.msg_id").alias("link_msg_id"), F.col("link.received_at").alias("link_received_at"),
        (seconds / 3600).alias("hours_since_link"),
    )


def mailed_listing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices that mails quote for listings, beside the asking price stored at that time.

    An offer is matched by address and town, and compared with the newest
    snapshot up to the day the mail came.
    """
    keep = [*MESSAGE_KEY, "received_at", "exported_at"]
    mails = decoded_latest(spark, tables_dir, keep=keep, columns=["decoded", "body_html"], in_scan=True).where("decoded")
    offers = mails.select(*MESSAGE_KEY, utc_date("received_at").alias("day"), F.explode(price_offers("body_html")).alias("offer"))
    offers = offers.select(*MESSAGE_KEY, "day", "offer.*").distinct()
    history = read_listing_history(spark, table_path(tables_dir, "listing_history"))
    stored = history.select("address", "town", "snapshot_date", digits_to_long("last_price").alias("price")).where("price is not null")
    prices = stored.groupBy("address", "town", "snapshot_date").agg(F.min("price").alias("price"))
    joined = join_as_of(offers, prices, ["address", "town"], "day", "snapshot_date", strictly_before=False, name="stored")
    return joined.select(
        *MESSAGE_KEY, "address", "town", "mailed_price", F.col("stored.snapshot_date").alias("stored_date"), F.col("stored.price").alias("stored_price")
    )


def redacted_mail_archive(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """A readable copy of the mail without login tokens, written as a table.

    Every token value in a body is replaced, in links as in visible text, comments
    and scripts.  Raw messages are left out, as they hold the tokens, too.
    """
    keep = [*MESSAGE_KEY, "received_at", "exported_at"]
    mails = decoded_latest(spark, tables_dir, keep=keep, columns=["decoded", "from_header", "subject", "body_html"], in_scan=True)
    counted = F.coalesce(F.regexp_count("body_html", F.lit(TOKEN_VALUE)), F.lit(0)).alias("tokens_removed")
    redacted = F.regexp_replace("body_html", TOKEN_VALUE, "$1removed").alias("body_html")
    path = table or f"{run_folder(spark, 'redacted_mail')}/messages"
    mails.where("decoded").select(*MESSAGE_KEY, "received_at", "from_header", "subject", redacted, counted).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def agent_mail_missing_token(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER,
                             mailbox: str | None = None) -> DataFrame:
    """Mail from ``sender`` that carries no login token."""
    links = filter_by_sender(decoded_latest(spark, tables_dir, mailbox=mailbox, sender=sender), sender)
    links = with_token_link(links, F.lit(""))
    return links.where(F.col("token").isNull()).select("mailbox", "msg_id", "received_at", "date_header")


def latest_token_per_mailbox(spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER,
                             base_url: str = DEFAULT_LOGIN_URL, mailbox: str | None = None) -> DataFrame:
    """Each mailbox's newest usable login link from ``sender``."""
    links = token_links(spark, tables_dir, sender, base_url, mailbox).where(F.col("token").isNotNull())
    best = links.groupBy("mailbox").agg(
        F.min_by(F.struct("msg_id", "received_at", "token", "link"), F.col("msg_no")).alias("b")
    )
    return best.select("mailbox", "b.msg_id", "b.received_at", "b.token", "b.link")


def agent_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login links for mail from every active agent, each with its own URL."""
    latest = decoded_latest(spark, tables_dir).where(F.col("decoded"))
    agents = _agents(spark, tables_dir).where(F.col("active"))
    per_header = agents.groupBy("from_header").agg(
        F.min_by(F.struct("agent_id", "login_base_url"), F.col("agent_id")).alias("a")
    )
    joined = latest.join(per_header, "from_header")
    base = F.concat(F.col("a.login_base_url"), F.lit("?token="))
    linked = with_token_link(joined, base)
    return linked.select(
        "mailbox", "msg_id", F.col("a.agent_id").alias("agent_id"), "received_at", "token", "link"
    )


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once, with its decoded headers and HTML body."""
    keep = ["mailbox", "msg_id", "received_at", "exported_at", "snippet"]
    latest = decoded_latest(spark, tables_dir, keep=keep, columns=None, in_scan=True)
    return latest.select(
        "mailbox", "msg_id", "received_at", "decoded", "from_header", "subject",
        "date_header", "content_type", "body_html", "snippet",
    )


def mailbox_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per mailbox, before any sender filter."""
    keys = _messages(spark, tables_dir).select("mailbox", "msg_id").distinct()
    return keys.groupBy("mailbox").agg(F.count("*").alias("message_count"))


def messages_with_label(spark: SparkSession, tables_dir: str, label: str = "UNREAD") -> DataFrame:
    """Messages whose latest export carries ``label``."""
    latest = latest_exports(_messages(spark, tables_dir).select(*MESSAGE_KEY, "received_at", "exported_at", "labels"))
    return latest.where(F.array_contains("labels", label)).select("mailbox", "msg_id", "received_at")


def message_export_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message: its latest export, all columns unchanged.

    Picked in the scan when the re-exported keys fit the broadcast bound, so
    the raw messages are not shuffled; otherwise one ``max_by`` aggregate.
    """
    msgs = _messages(spark, tables_dir)
    latest, unique = keep_one_per_key_in_scan(msgs, MESSAGE_KEY, order="exported_at")
    return latest.select(*msgs.columns) if unique else latest_exports(msgs).select(*msgs.columns)


def mailbox_message_numbers(spark: SparkSession, tables_dir: str, mailbox: str | None = None, label: str | None = None) -> DataFrame:
    """Position of each message in its mailbox, newest first; with a ``label``, only messages that carry it."""
    ensure_checkpoint_dir(spark)
    columns = [*MESSAGE_KEY, "received_at", "exported_at", *(["labels"] if label is not None else [])]
    latest = latest_exports(_messages(spark, tables_dir, mailbox).select(*columns))
    if label is not None:
        latest = latest.where(F.array_contains("labels", label))
    return number_messages(latest).select("mailbox", "msg_id", "msg_no")


def undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports whose raw content is NULL or not URL-safe base64 (JVM check)."""
    msgs = _messages(spark, tables_dir)
    bad = msgs.select("mailbox", "msg_id", "exported_at", raw_problem("raw").alias("reason"))
    return bad.where(F.col("reason").isNotNull()).dropDuplicates(["mailbox", "msg_id", "exported_at"])


def sender_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages per sender address and UTC day."""
    latest = decoded_latest(spark, tables_dir, columns=SENDER_COLUMNS).where(F.col("decoded"))
    keyed = latest.select(sender_address("from_header").alias("sender"), utc_date("received_at").alias("day"))
    return keyed.groupBy("sender", "day").agg(F.count("*").alias("message_count"))


def duplicate_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login tokens found in more than one message, from any sender."""
    latest = decoded_latest(spark, tables_dir, columns=["decoded", "hrefs"]).where(F.col("decoded"))
    tokens = latest.select(first_token("hrefs").alias("token"), "received_at").where(F.col("token").isNotNull())
    grouped = tokens.groupBy("token").agg(
        F.count("*").alias("message_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return grouped.where(F.col("message_count") >= 2)


def agent_sender_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail whose From header misses an agent's exact header only by case or
    display name: same address, different header text."""
    latest = decoded_latest(spark, tables_dir, columns=SENDER_COLUMNS).where(F.col("decoded"))
    agents = _agents(spark, tables_dir)
    exact = agents.select(F.col("from_header").alias("exact_header")).distinct()
    by_address = agents.select(angle_address("from_header").alias("address"), "agent_id").groupBy(
        "address"
    ).agg(F.min("agent_id").alias("agent_id"))
    msgs = latest.select("mailbox", "msg_id", "from_header", angle_address("from_header").alias("address"))
    not_exact = msgs.join(exact, msgs.from_header == exact.exact_header, "left_anti")
    return not_exact.join(by_address, "address").select(
        "mailbox", "msg_id", "agent_id", "from_header"
    )


def distinct_senders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different From headers per mailbox, over decodable messages.

    A two-stage aggregation (distinct pairs, then counts): exact, and the
    shuffle carries one row per distinct (mailbox, header).
    """
    latest = decoded_latest(spark, tables_dir, columns=SENDER_COLUMNS).where(F.col("decoded"))
    pairs = latest.select("mailbox", "from_header").distinct()
    return pairs.groupBy("mailbox").agg(F.count("from_header").cast("double").alias("approx_senders"))
