"""Bulk table maintenance: checked loads, partial updates and deletes.

Each operator takes a table and a frame of incoming rows or changes and
returns the next snapshot (or the per-row verdicts), with rejected changes
reported as rows carrying a reason. Nothing is updated in place: Parquet
snapshots are written to new locations by the jobs.

Checks are plain column expressions evaluated in one pass; references to
other tables are left joins against de-duplicated key sets; "first row per
key" and "duplicate key" decisions aggregate per key (combined map-side)
and join the result back, so a key shared by very many rows never lands in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from arrears.functions.text import compact_json, is_json_object
from arrears.sources.tables import drop_copies

LEDGER_STATUSES = ["completed", "pending", "failed"]
PAYMENT_STATUSES = ["completed", "failed", "pending", "reversed"]
CASE_STATUSES = ["new", "in_progress", "resolved", "closed", "Active"]
ROLES = ["admin", "manager", "collector", "viewer"]
# E-mail shape: one '@' with non-empty parts, no whitespace, and a '.'
# with text on both sides inside the domain part.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first check that fails, else NULL. Each check is a
    (failure condition, reason) pair; a NULL condition is not a failure."""
    expr = None
    if not checks:
        return F.lit(None).cast(StringType())
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast(StringType()))


def verdict(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    """``df`` plus ``reason`` (first failing check) and ``accepted``."""
    return (df.withColumn("reason", first_failure(checks))
            .withColumn("accepted", F.col("reason").isNull()))


def _exists(keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL keys with a marker column, for left-join lookups."""
    return keys.select(F.col(key)).filter(F.col(key).isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))


def blank(text: Column) -> Column:
    """NULL or empty after trimming."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


# ---------------------------------------------------------------- checked loads

def check_accounts(accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Per account: unknown customer, unknown branch code (exact text) or a
    missing amount or status. NULL or negative DPD is accepted."""
    rows = (accounts
            .join(_exists(customers, "customer_id", "_cust"), "customer_id", "left")
            .join(_exists(branches, "branch_code", "_branch"), "branch_code", "left"))
    return verdict(rows, [
        (F.col("_cust").isNull(), "unknown_customer"),
        (F.col("_branch").isNull(), "unknown_branch"),
        (F.col("outstanding_amount").isNull() | F.col("account_status").isNull(), "required"),
    ]).drop("_cust", "_branch")


def check_targets(targets: DataFrame, branches: DataFrame) -> DataFrame:
    """Per target row: unknown branch, month outside 1-12 or year before
    2020, missing amount, or a branch-month given more than once (every
    such row fails). A zero target is accepted."""
    key = ["branch_id", "target_year", "target_month"]
    # Rows per key by aggregation (combined map-side), joined back: no task
    # ever holds all rows of one key.
    per_key = targets.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    dup = F.col("_rows") > 1
    rows = (targets.join(per_key, key, "left")
            .join(_exists(branches.select(F.col("id").alias("branch_id")), "branch_id",
                          "_branch"), "branch_id", "left"))
    return verdict(rows, [
        (F.col("_branch").isNull(), "unknown_branch"),
        (~F.col("target_month").between(1, 12) | (F.col("target_year") < 2020)
         | F.col("target_month").isNull() | F.col("target_year").isNull(), "period"),
        (F.col("target_amount").isNull(), "required"),
        (dup, "duplicate_key"),
    ]).drop("_branch", "_rows")


def check_cases(cases: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Per case: unknown account, customer differing from the account's,
    unknown status, or an assigned collector that is not a user (NULL means
    unassigned and is accepted)."""
    acct = accounts.select("account_id", F.col("customer_id").alias("_acct_customer"),
                           F.lit(True).alias("_acct"))
    rows = (cases.join(acct, "account_id", "left")
            .join(_exists(users.select(F.col("id").alias("assigned_collector_id")),
                          "assigned_collector_id", "_user"), "assigned_collector_id", "left"))
    return verdict(rows, [
        (F.col("_acct").isNull(), "unknown_account"),
        (~F.col("customer_id").eqNullSafe(F.col("_acct_customer")), "customer_mismatch"),
        (~F.coalesce(F.col("case_status").isin(CASE_STATUSES), F.lit(False)), "status"),
        (F.col("assigned_collector_id").isNotNull() & F.col("_user").isNull(),
         "unknown_collector"),
    ]).drop("_acct", "_acct_customer", "_user")


def check_dashboards(dashboards: DataFrame, users: DataFrame) -> DataFrame:
    """Per dashboard: unknown owner, blank name, layout that is not a JSON
    object (NULL is fine), or a second default for one user (the earliest
    default by creation time, then id, is the one kept)."""
    # Each user's earliest default (by creation time, then id) by aggregation.
    first_default = (dashboards.filter(F.col("is_default"))
                     .groupBy("user_id")
                     .agg(F.min(F.struct("created_at", "id")).alias("_first")))
    rows = (dashboards.join(first_default, "user_id", "left")
            .join(_exists(users.select(F.col("id").alias("user_id")), "user_id", "_user"),
                  "user_id", "left"))
    return verdict(rows, [
        (F.col("_user").isNull(), "unknown_user"),
        (blank(F.col("dashboard_name")), "required"),
        (F.col("layout_config").isNotNull() & ~is_json_object(F.col("layout_config")), "layout"),
        (F.col("is_default") & (F.struct("created_at", "id") > F.col("_first")),
         "extra_default"),
    ]).drop("_user", "_first")


def widget_rule_checks(prefix: str = "") -> list[tuple[Column, str]]:
    """Field rules of a widget: type and title present, non-negative
    positions, width 1-12, height 1-10 and a JSON-object config."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        (blank(c("widget_type")) | blank(c("widget_title")), "required"),
        (c("position_x").isNull() | c("position_y").isNull() | (c("position_x") < 0)
         | (c("position_y") < 0), "position"),
        (~F.coalesce(c("width").between(1, 12), F.lit(False)), "width"),
        (~F.coalesce(c("height").between(1, 10), F.lit(False)), "height"),
        (~is_json_object(c("config")), "config"),
    ]


def check_widgets(widgets: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Per incoming widget: the field rules, then an existing dashboard."""
    rows = widgets.join(_exists(dashboards.select(F.col("id").alias("dashboard_id")),
                                "dashboard_id", "_board"), "dashboard_id", "left")
    return verdict(rows, widget_rule_checks() + [
        (F.col("_board").isNull(), "unknown_dashboard")]).drop("_board")


def first_accepted_per_key(df: DataFrame, key: Column, order: str,
                           checks_before: list[tuple[Column, str]],
                           checks_after: list[tuple[Column, str]],
                           duplicate_reason: str) -> DataFrame:
    """Sequential "accept the first row per key" in one pass.

    Rows are processed in ``order``; a row is a duplicate if an earlier
    *accepted* row has the same key. Because the other checks do not
    depend on order, a row is accepted exactly when it passes them all and
    is the first such row of its key, so the first eligible row per key is
    found with a window minimum instead of a sequential scan.
    """
    before = first_failure(checks_before)
    after = first_failure(checks_after)
    eligible = before.isNull() & after.isNull()
    # The first eligible position per key, by aggregation (combined
    # map-side) and joined back, so a key shared by very many rows is never
    # gathered into one task.
    marked = df.withColumn("_key", key).withColumn("_eligible", eligible)
    firsts = (marked.filter("_eligible").groupBy("_key")
              .agg(F.min(order).alias("_first_ok")))
    joined = marked.join(firsts, "_key", "left")
    is_dup = F.col("_first_ok").isNotNull() & (F.col("_first_ok") < F.col(order))
    reason = F.when(before.isNotNull(), before).when(is_dup, F.lit(duplicate_reason)) \
        .otherwise(after)
    return (joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
            .drop("_key", "_eligible", "_first_ok"))


def check_branch_creates(branches: DataFrame, users: DataFrame) -> DataFrame:
    """Branch creation in ascending id: trimmed text fields, then required
    code and name, the first row per exact trimmed code, a known manager."""
    rows = branches.select(
        "id", F.trim("branch_code").alias("branch_code"),
        F.trim("branch_name").alias("branch_name"),
        F.trim("region").alias("region"), F.trim("city").alias("city"), "manager_id", "is_active")
    rows = rows.join(_exists(users.select(F.col("id").alias("manager_id")), "manager_id",
                             "_manager"), "manager_id", "left")
    checked = first_accepted_per_key(
        rows, F.col("branch_code"), "id",
        [(blank(F.col("branch_code")) | blank(F.col("branch_name")), "required")],
        [(F.col("manager_id").isNotNull() & F.col("_manager").isNull(), "unknown_manager")],
        "duplicate_code")
    return checked.drop("_manager")


def normalised_email(email: Column) -> Column:
    return F.lower(F.trim(email))


def check_registrations(users: DataFrame) -> DataFrame:
    """User registration in ascending id: normalised e-mail shape, required
    names, a known role, then the first account per e-mail."""
    rows = users.select("id", normalised_email(F.col("email")).alias("email"),
                        F.trim("first_name").alias("first_name"),
                        F.trim("last_name").alias("last_name"), "role", "is_active")
    return first_accepted_per_key(
        rows, F.col("email"), "id",
        [(~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False)), "invalid_email"),
         (blank(F.col("first_name")) | blank(F.col("last_name")), "required"),
         (~F.coalesce(F.col("role").isin(ROLES), F.lit(False)), "invalid_role")],
        [], "duplicate_email")


def add_users(users: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register new users; returns ``(next_snapshot, rejected)``.

    The rules of :func:`check_registrations` apply, and an address that any existing
    user has, active or not, is a duplicate. Accepted users are active.
    """
    taken = users.select(normalised_email(F.col("email")).alias("email")).distinct() \
        .withColumn("_taken", F.lit(True))
    reason = F.coalesce("reason", F.when(F.col("_taken"), F.lit("duplicate_email")))
    checked = (check_registrations(new.withColumn("is_active", F.lit(True)))
               .join(taken, "email", "left").withColumn("reason", reason))
    added = checked.filter(F.col("reason").isNull()).select(*users.columns)
    return users.unionByName(added), checked.filter(F.col("reason").isNotNull()).select(
        *users.columns, "reason")


def check_ledger_rows(ledger: DataFrame, branches: DataFrame) -> DataFrame:
    """Ledger rows: required fields, a known status and a known branch; each
    id once. Accepted rows get ``load_month`` for month partitioning."""
    rows = drop_copies(ledger, "id").join(
        _exists(branches.select(F.col("id").alias("branch_id")), "branch_id", "_branch"),
        "branch_id", "left")
    checked = verdict(rows, [
        (F.col("branch_id").isNull() | F.col("transaction_date").isNull()
         | F.col("amount").isNull() | F.col("status").isNull(), "required"),
        (~F.coalesce(F.col("status").isin(LEDGER_STATUSES), F.lit(False)), "status"),
        (F.col("_branch").isNull(), "unknown_branch"),
    ]).drop("_branch")
    return checked.withColumn("load_month", F.trunc(F.to_date("transaction_date"), "month"))


def check_payment_feed(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payment feed rows, each transaction once: required date, amount and
    status, a known status and a known account. Accepted rows get
    ``payment_month`` for month partitioning."""
    rows = drop_copies(feed, "transaction_id").join(
        _exists(accounts, "account_id", "_acct"), "account_id", "left")
    checked = verdict(rows, [
        (F.col("payment_date").isNull() | F.col("payment_amount").isNull()
         | F.col("transaction_status").isNull(), "required"),
        (~F.coalesce(F.col("transaction_status").isin(PAYMENT_STATUSES), F.lit(False)),
         "status"),
        (F.col("_acct").isNull(), "unknown_account"),
    ]).drop("_acct")
    return checked.withColumn("payment_month", F.trunc("payment_date", "month"))


# ---------------------------------------------------------------- changes

def patch_rows(table: DataFrame, patches: DataFrame, key: str,
               rules: list[tuple[Column, str]] | None = None,
               scope: DataFrame | None = None,
               count_all: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates; returns ``(next_snapshot, rejected)``.

    ``patches`` holds ``key``, ``fields`` (the names a patch sets) and one
    column per settable field, so "set to NULL" differs from "leave alone".
    A patch is rejected when it names no field or a column the table does
    not have, when its key is unknown or outside ``scope`` (a frame of
    allowed keys), when it breaks a field rule (checked on the patched row,
    columns prefixed ``new_``), or when its key has another valid patch. With
    ``count_all`` invalid patches count as well: every patch of a key that is
    patched more than once is rejected.
    """
    columns = [c for c in table.columns if c != key]
    known = F.array(*[F.lit(c) for c in columns])
    base = table.select(key, F.lit(True).alias("_found"))
    if scope is not None:
        base = base.join(scope.select(key, F.lit(True).alias("_owned")).distinct(), key, "left")
    else:
        base = base.withColumn("_owned", F.lit(True))
    joined = patches.join(base, key, "left")
    # The row as it would look after the patch, for the field rules.
    current = table.select(key, *[F.col(c).alias(f"_old_{c}") for c in columns])
    joined = joined.join(current, key, "left")
    for c in columns:
        patched = F.col(c) if c in patches.columns else F.lit(None)
        joined = joined.withColumn(f"new_{c}", F.when(F.array_contains("fields", c), patched)
                                   .otherwise(F.col(f"_old_{c}")))
    checks = [
        (F.coalesce(F.size("fields"), F.lit(0)) <= 0, "no_fields"),
        (F.size(F.array_except("fields", known)) > 0, "unknown_field"),
        (F.col("_found").isNull(), "not_found"),
        (F.col("_owned").isNull(), "not_owned"),
    ] + list(rules or [])
    # A key with several otherwise valid patches is ambiguous: all of its
    # patches are rejected. Valid patches are counted per key by aggregation.
    first_pass = joined.withColumn("_reason", first_failure(checks))
    counted = first_pass if count_all else first_pass.filter(F.col("_reason").isNull())
    valid_n = (counted.groupBy(key)
               .agg(F.count(F.lit(1)).alias("_valid_n")))
    checked = (first_pass.join(valid_n, key, "left")
               .withColumn("reason", F.coalesce(F.col("_reason"), F.when(
                   F.col("_valid_n") > 1, F.lit("ambiguous"))))
               .withColumn("accepted", F.col("reason").isNull()))
    accepted = checked.filter("accepted").select(key, "fields", *[f"new_{c}" for c in columns])
    rejected = checked.filter(~F.col("accepted")).select(key, "fields", "reason")
    merged = table.join(accepted, key, "left")
    out = [F.col(key)] + [
        F.when(F.coalesce(F.array_contains("fields", c), F.lit(False)), F.col(f"new_{c}"))
        .otherwise(F.col(c)).alias(c) for c in columns]
    return merged.select(*out), rejected


def patch_widgets(widgets: DataFrame, dashboards: DataFrame, patches: DataFrame,
                  owner: int) -> tuple[DataFrame, DataFrame]:
    """Apply widget patches for one owner; returns ``(next_snapshot, rejected)``.

    Each patch names its ``dashboard_id`` and widget ``id``. Besides the
    generic checks, the dashboard must belong to ``owner``, the widget must
    sit on that dashboard, and every field the patch names must keep its
    rule (type and title present, positions >= 0, width 1-12, height 1-10,
    config a JSON object). Titles are trimmed and configs stored as compact
    JSON text.
    """
    owned = dashboards.filter(F.col("user_id") == owner).select(
        F.col("id").alias("dashboard_id"), F.lit(True).alias("_board_owned"))
    config = F.col("config")
    prepared = (patches.join(owned, "dashboard_id", "left")
                .withColumn("widget_title", F.trim("widget_title"))
                .withColumn("config", F.when(is_json_object(config),
                                             compact_json(config))
                            .otherwise(config)))
    rules = [(F.col("_board_owned").isNull(), "not_owned"),
             (~F.col("dashboard_id").eqNullSafe(F.col("_old_dashboard_id")), "not_on_dashboard")]
    for (failed, reason), field in zip(widget_rule_checks("new_"), (
            ["widget_type", "widget_title"], ["position_x", "position_y"], ["width"], ["height"],
            ["config"])):
        named = F.arrays_overlap(F.col("fields"), F.array(*[F.lit(f) for f in field]))
        rules.append((named & failed, reason))
    return patch_rows(widgets, prepared, "id", rules)


def soft_delete(table: DataFrame, keys: DataFrame, key: str = "id",
                flag: str = "is_active") -> tuple[DataFrame, DataFrame]:
    """Set ``flag`` false for the listed keys and keep every row; returns
    ``(next_snapshot, not_found)``. Repeated keys act once; running it
    twice gives the same snapshot."""
    wanted = keys.select(key).distinct().withColumn("_hit", F.lit(True))
    snapshot = table.join(wanted, key, "left").select(
        *[F.when(F.col("_hit").isNotNull(), F.lit(False)).otherwise(F.col(c)).alias(c)
          if c == flag else F.col(c) for c in table.columns])
    missing = wanted.join(table.select(key), key, "left_anti").select(
        key, F.lit("not_found").alias("reason"))
    return snapshot, missing


def delete_rows(table: DataFrame, keys: DataFrame, key: str = "id",
                scope: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Remove rows whose key is listed and (if given) within ``scope``, a
    frame of deletable keys; returns ``(next_snapshot, not_removed)``."""
    wanted = keys.select(key).distinct()
    removable = wanted.join(table.select(key), key, "left_semi")
    if scope is not None:
        removable = removable.join(scope.select(key), key, "left_semi")
    snapshot = table.join(removable, key, "left_anti")
    kept = wanted.join(removable, key, "left_anti").select(key, F.lit("not_found").alias("reason"))
    return snapshot, kept


def upsert(table: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose key is not in ``batch``, plus the batch (one
    row per key): merging the same batch again changes nothing."""
    batch = batch.dropDuplicates([key])
    if table is None:
        return batch
    return table.join(batch.select(key), key, "left_anti").unionByName(batch)


def set_default(dashboards: DataFrame, patches: DataFrame,
                owner: int) -> tuple[DataFrame, DataFrame]:
    """Apply ordered dashboard patches for one owner.

    ``patches`` holds ``seq`` (application order), ``id``, ``fields`` and
    the settable columns (``dashboard_name``, ``layout_config``,
    ``is_default``). Patches on dashboards the owner does not have, or
    naming no field, are rejected. A later patch of a field wins; making a
    dashboard the default clears the owner's other defaults, so only the
    last accepted default-setting patch keeps its dashboard as default.
    """
    owned = dashboards.filter(F.col("user_id") == owner).select("id", F.lit(True).alias("_own"))
    checked = verdict(patches.join(owned, "id", "left"), [
        (F.coalesce(F.size("fields"), F.lit(0)) <= 0, "no_fields"),
        (F.size(F.array_except("fields", F.array(*[F.lit(c) for c in (
            "dashboard_name", "layout_config", "is_default")]))) > 0, "unknown_field"),
        (F.col("_own").isNull(), "not_owned"),
    ])
    accepted = checked.filter("accepted")
    rejected = checked.filter(~F.col("accepted")).select("seq", "id", "fields", "reason")
    latest = {}
    for c in ("dashboard_name", "layout_config", "is_default"):
        named = accepted.filter(F.array_contains("fields", c))
        win = Window.partitionBy("id").orderBy(F.col("seq").desc())
        latest[c] = named.withColumn("_r", F.row_number().over(win)).filter("_r = 1") \
            .select("id", F.col(c).alias(f"_new_{c}"), F.col("seq").alias(f"_seq_{c}"))
    promoted = accepted.filter(F.array_contains("fields", "is_default") & F.col("is_default"))
    last_promotion = promoted.agg(F.max("seq")).scalar()
    out = dashboards
    for c, frame in latest.items():
        out = out.join(frame, "id", "left")
    out = out.withColumn("_promo_seq", last_promotion)
    # A promotion clears the owner's other defaults unless a later patch
    # sets that dashboard's flag again.
    cleared = (F.col("user_id") == owner) & F.col("_promo_seq").isNotNull() & (
        F.col("_seq_is_default").isNull() | (F.col("_seq_is_default") < F.col("_promo_seq")))
    default = F.when(cleared, F.lit(False)).when(F.col("_seq_is_default").isNotNull(),
                                                  F.col("_new_is_default")) \
        .otherwise(F.col("is_default")).cast(BooleanType())
    snapshot = out.select(
        "id", "user_id",
        F.when(F.col("_seq_dashboard_name").isNotNull(), F.col("_new_dashboard_name"))
        .otherwise(F.col("dashboard_name")).alias("dashboard_name"),
        F.when(F.col("_seq_layout_config").isNotNull(), F.col("_new_layout_config"))
        .otherwise(F.col("layout_config")).alias("layout_config"),
        default.alias("is_default"), "created_at")
    return snapshot, rejected


def absent_rows(table: DataFrame, rows: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """``rows`` with a verdict: ``exists`` when the table has the key already,
    ``duplicate_key`` when an earlier row of the batch (by ``order``) has it."""
    keys = [key] if isinstance(key, str) else list(key)
    positioned = rows.withColumn("_pos", F.col(order))
    # The first position per key by aggregation, joined back.
    firsts = positioned.groupBy(*keys).agg(F.min("_pos").alias("_first"))
    present = table.select(*keys).distinct().withColumn("_exists", F.lit(True))
    return verdict(positioned.join(firsts, keys, "left").join(present, keys, "left"), [
        (F.col("_exists").isNotNull(), "exists"),
        (F.col("_pos") > F.col("_first"), "duplicate_key"),
    ])


def insert_if_absent(table: DataFrame, rows: DataFrame, key: str | list[str],
                     order: str) -> tuple[DataFrame, DataFrame]:
    """Add rows whose natural key is new; returns ``(next_snapshot, rejected)``.

    Rejected rows carry the reasons of :func:`absent_rows`. Running the same
    batch again inserts nothing more.
    """
    checked = absent_rows(table, rows, key, order)
    accepted = checked.filter("accepted").select(*table.columns)
    rejected = checked.filter(~F.col("accepted")).select(*rows.columns, "reason")
    return table.unionByName(accepted), rejected


# ---------------------------------------------------------------- rule-based checks

def required(*columns: str) -> tuple[Column, str]:
    """Fails when any column is NULL or blank after trimming."""
    failed = None
    for c in columns:
        cond = blank(F.col(c).cast("string"))
        failed = cond if failed is None else failed | cond
    return failed, "required"


def in_range(column: str, low: int | None = None, high: int | None = None,
             reason: str | None = None) -> tuple[Column, str]:
    """Fails unless the value is an integer within [low, high] (either end open)."""
    value = F.col(column).cast("string").try_cast("bigint")
    ok = value.isNotNull()
    if low is not None:
        ok = ok & (value >= low)
    if high is not None:
        ok = ok & (value <= high)
    return ~F.coalesce(ok, F.lit(False)), reason or column


def one_of(column: str, values: list[str], reason: str | None = None) -> tuple[Column, str]:
    """Fails unless the value is one of ``values`` exactly."""
    return ~F.coalesce(F.col(column).isin(values), F.lit(False)), reason or column


def email_shape(column: str, reason: str = "invalid_email") -> tuple[Column, str]:
    """Fails unless the trimmed, lower-cased value looks like an e-mail."""
    return ~F.coalesce(normalised_email(F.col(column)).rlike(EMAIL_PATTERN), F.lit(False)), reason


def json_object(column: str, reason: str | None = None,
                allow_null: bool = False) -> tuple[Column, str]:
    """Fails unless the text is a JSON object (NULL passes with ``allow_null``)."""
    failed = ~is_json_object(F.col(column))
    if allow_null:
        failed = F.col(column).isNotNull() & failed
    return failed, reason or column


def validate_rows(rows: DataFrame, rules: list[tuple[Column, str]],
                  trim: list[str] | None = None, unique: list[str] | None = None,
                  parents: list[tuple[str, DataFrame, str]] | None = None) -> DataFrame:
    """Split incoming rows into accepted and rejected with the first failing
    reason.

    ``trim`` columns are trimmed first; ``rules`` are (failure condition,
    reason) pairs such as :func:`required`, :func:`in_range`,
    :func:`one_of`, :func:`email_shape` and :func:`json_object`;
    ``parents`` are ``(column, parent_frame, parent_key)`` references
    checked with a left join (reason ``missing_<column>``); ``unique``
    columns form a key that fails as ``duplicate_key`` on every row sharing
    it. Returns ``rows`` plus ``reason`` and ``accepted``.
    """
    out = rows
    for c in trim or []:
        out = out.withColumn(c, F.trim(c))
    checks = list(rules)
    for i, (column, parent, parent_key) in enumerate(parents or []):
        flag = f"_parent{i}"
        found = parent.select(F.col(parent_key).alias(column)).filter(
            F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))
        out = out.join(found, column, "left")
        checks.append((F.col(column).isNotNull() & F.col(flag).isNull(), f"missing_{column}"))
    if unique:
        per_key = out.groupBy(*unique).agg(F.count(F.lit(1)).alias("_key_rows"))
        out = out.join(per_key, unique, "left")
        checks.append((F.col("_key_rows") > 1, "duplicate_key"))
    checked = verdict(out, checks)
    return checked.drop("_key_rows", *[f"_parent{i}" for i in range(len(parents or []))])
