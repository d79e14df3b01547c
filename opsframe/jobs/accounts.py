"""Jobs over the two copies of the accounts table and its change stream.

``accounts_primary`` is the source of truth, ``accounts_replica`` a drifted
copy, and ``account_changes`` the keyed change log of the table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.masking import mask_email, mask_text, seal
from opsframe.operators import changes as ch
from opsframe.operators import reconcile as rc
from opsframe.operators import relational as rel
from opsframe.plans.common import distinct_by, materialize
from opsframe.session import run_dir
from opsframe.sources.tables import read_table

KEY = "account_id"
# Caller key used to seal personal data in the protected view (16 bytes).
DEFAULT_SEAL_KEY = "opsframe-demo-k1"


def _primary(spark, base):
    return read_table(spark, base, "accounts_primary")


def _replica(spark, base):
    return read_table(spark, base, "accounts_replica")


def _changes(spark, base):
    return distinct_by(read_table(spark, base, "account_changes"),
                       ["partition_id", "msg_offset"])


def backfill_balances(spark: SparkSession, base: str) -> DataFrame:
    """Replica rows with NULL balances filled from the primary."""
    return rc.backfill_nulls(_replica(spark, base), _primary(spark, base), KEY, "balance")


def erased_accounts(spark: SparkSession, base: str, mode: str = "anonymise") -> DataFrame:
    """Accounts with the personal data of deleted subjects anonymised (or,
    in mode 'delete', their rows dropped)."""
    # Copies of a message do not change the set of subjects, so the filter
    # reads the raw change table and is pushed into the scan.
    subjects = (read_table(spark, base, "account_changes").where(F.col("op") == "delete")
                .select(KEY).distinct().withColumn("_subject", F.lit(True)))
    primary = _primary(spark, base)
    if mode == "delete":
        return primary.join(subjects, KEY, "left_anti")
    j = primary.join(subjects, KEY, "left")
    is_subject = F.coalesce(F.col("_subject"), F.lit(False))
    return j.select(*[
        F.when(is_subject, F.concat(F.lit("erased-"), F.col(KEY).cast("string"),
                                    F.lit("@invalid"))).otherwise(F.col("email")).alias("email")
        if c == "email" else
        F.when(is_subject, F.lit("erased")).otherwise(F.col("display_name")).alias(c)
        if c == "display_name" else
        F.when(is_subject, F.lit(None).cast("string")).otherwise(F.col("notes")).alias(c)
        if c == "notes" else F.col(c)
        for c in primary.columns])


def protected_accounts(spark: SparkSession, base: str, key: str = DEFAULT_SEAL_KEY) -> DataFrame:
    """Masked email and name for analysts, plus the email sealed with a key."""
    p = _primary(spark, base)
    return p.select(KEY, mask_email(F.col("email")).alias("email_masked"),
                    mask_text(F.col("display_name")).alias("name_masked"),
                    seal(F.col("email"), key).alias("email_sealed"))


def replica_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Replica accounts missing from the primary: by key (NOT EXISTS) and by
    email with SQL NOT IN semantics."""
    r, p = _replica(spark, base), _primary(spark, base)
    a = rel.anti_join(r, p.select(KEY), KEY).select(F.lit("not_exists").alias("form"), KEY)
    b = rel.not_in(r, p.select("email"), "email").select(F.lit("not_in").alias("form"), KEY)
    return a.unionByName(b)


def deleted_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with at least one delete change, each once."""
    # A semi join ignores repeated matches, so no deduplication is needed.
    deletes = read_table(spark, base, "account_changes").where(F.col("op") == "delete")
    return rel.semi_join(_primary(spark, base), deletes, KEY).select(KEY, "email", "status")


def account_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each account with its change count and latest change time."""
    out = rel.join_aggregate(
        _primary(spark, base).select(KEY, "status"), _changes(spark, base), KEY,
        {"changes": F.count(F.lit(1)), "last_change": F.max("ts")}, {"changes": 0})
    return out.select(KEY, "status", "changes", "last_change")


def balance_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Balances by region and status with subtotals and a grand total."""
    return rel.rollup_totals(_primary(spark, base), ["region", "status"],
                             {"accounts": F.count(F.lit(1)), "balance": F.sum("balance")})


def balance_windows(spark: SparkSession, base: str) -> DataFrame:
    """Rank, row number, region total and previous balance per region."""
    p = _primary(spark, base).select(KEY, "region", "balance")
    return rel.window_analytics(p, "region", [F.desc("balance"), F.asc(KEY)], "balance")


def account_pages(spark: SparkSession, base: str) -> DataFrame:
    """A keyset page after ('active', 500) and the offset page of rows 101-150,
    ordered by status then account_id."""
    p = _primary(spark, base).select(KEY, "status")
    keys = ["status", KEY]
    a = rel.keyset_page(p, keys, ["active", 500], 50).withColumn("page", F.lit("keyset"))
    b = rel.offset_page(p, keys, 100, 50).withColumn("page", F.lit("offset"))
    return a.unionByName(b).select("page", KEY, "status", F.col("position").cast("int"))


def account_sample(spark: SparkSession, base: str, n: int = 100, seed: int = 7) -> DataFrame:
    """A seeded sample of accounts."""
    return rel.seeded_sample(_primary(spark, base).select(KEY, "email", "status"), KEY, n, seed)


def account_chunks(spark: SparkSession, base: str, size: int = 1000) -> DataFrame:
    """Key ranges of the primary with about ``size`` rows each."""
    return rc.plan_chunks(_primary(spark, base), KEY, size)


def checksum_report(spark: SparkSession, base: str, size: int = 1000) -> DataFrame:
    """Chunk both copies by the primary's key ranges, checksum every chunk and
    flag the chunks that differ. The checksum table is written per run."""
    p, r = _primary(spark, base), _replica(spark, base)
    chunks = materialize(rc.plan_chunks(p, KEY, size))
    rep = rc.checksum_report(p, r, KEY, chunks)
    out = f"{run_dir(spark, 'checksums')}/chunks"
    rep.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def replica_diff(spark: SparkSession, base: str) -> DataFrame:
    """INSERT, UPDATE and DELETE actions that make the replica equal the
    primary."""
    return rc.table_diff(_primary(spark, base), _replica(spark, base), KEY)


def synced_replica(spark: SparkSession, base: str) -> DataFrame:
    """Write the change set from primary to replica, apply it, write the new
    replica snapshot and verify its chunk checksums against the primary."""
    p, r = _primary(spark, base), _replica(spark, base)
    out = run_dir(spark, "sync")
    rc.change_set(p, r, KEY).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    rc.apply_change_set(r, changes, KEY).write.parquet(f"{out}/replica")
    snapshot = spark.read.parquet(f"{out}/replica")
    chunks = materialize(rc.plan_chunks(p, KEY))
    bad = rc.checksum_report(p, snapshot, KEY, chunks).where("differs").count()
    if bad:
        raise RuntimeError(f"synced replica differs from the primary in {bad} chunks")
    return snapshot


def conflict_winners(spark: SparkSession, base: str) -> DataFrame:
    """Two-way sync by newest update; gaps under a second stay unresolved."""
    return rc.resolve_by_newest(_primary(spark, base), _replica(spark, base), KEY)


def copy_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Copies of each distinct row to add to or remove from the replica."""
    return rc.multiset_diff(_primary(spark, base), _replica(spark, base))


def projection_differences(spark: SparkSession, base: str) -> DataFrame:
    """(account_id, email, status) rows present in only one copy."""
    return rc.symmetric_difference(_primary(spark, base), _replica(spark, base),
                                   [KEY, "email", "status"])


STATUSES = ("active", "suspended", "closed")


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Key, NULL, domain and orphan violations before a migration."""
    p, r = _primary(spark, base), _replica(spark, base)
    orphans = rel.anti_join(
        read_table(spark, base, "account_changes").where(F.col("op").isin("update", "delete")),
        p.select(KEY), KEY)
    checks = {}
    for name, df in (("accounts_primary", p), ("accounts_replica", r)):
        checks[(name, "duplicate_key")] = rel.duplicate_key_rows(df, KEY)
        checks[(name, "null_balance")] = df.where(F.col("balance").isNull())
        checks[(name, "bad_status")] = df.where(
            ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)))
    checks[("account_changes", "orphan_change")] = orphans
    return rel.count_violations(checks)


ARCHIVE_BEFORE = datetime(2024, 3, 1, tzinfo=timezone.utc)


def archived_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Closed accounts idle since before March go to an archive, the rest is
    kept. The archive is written first, then the kept rows, and the counts
    are checked against the input."""
    p = _primary(spark, base)
    pred = (F.col("status") == "closed") & (F.col("updated_at") < F.lit(ARCHIVE_BEFORE))
    tagged = rc.split_by_predicate(p, pred)
    out = run_dir(spark, "archive")
    tagged.where(F.col("dest") == "archive").write.parquet(f"{out}/archive")
    tagged.where(F.col("dest") == "kept").write.parquet(f"{out}/kept")
    archive, kept = spark.read.parquet(f"{out}/archive"), spark.read.parquet(f"{out}/kept")
    if archive.count() + kept.count() != p.count():
        raise RuntimeError("archive plus kept rows do not add up to the input")
    return archive.unionByName(kept)


def compacted_changes(spark: SparkSession, base: str,
                      as_of: datetime = datetime(2024, 3, 8, tzinfo=timezone.utc)) -> DataFrame:
    """Latest value per account as of a time; a tombstone deletes the key."""
    counted = read_table(spark, base, "account_changes").where(F.col("ts") <= F.lit(as_of))
    return ch.compacted(ch.key_states(ch.valid_changes(counted)))


def routed_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change messages fanned out to queues by routing-key pattern."""
    return ch.route(_changes(spark, base))


def schema_copy(spark: SparkSession, base: str) -> DataFrame:
    """Copy accounts into the new schema, then catch up from the change log."""
    p = _primary(spark, base)
    new = rc.copy_table(p, rename={"display_name": "full_name"},
                        casts={"balance": (F.col("balance") * 100).cast("long")
                               .alias("balance_cents")},
                        drop=("notes", "created_at", "region"))
    out = run_dir(spark, "schema_copy")
    new.write.parquet(f"{out}/copy")
    copy = spark.read.parquet(f"{out}/copy")
    if copy.count() != p.count():
        raise RuntimeError("copy row count differs from the source")
    states = ch.key_states(ch.valid_changes(read_table(spark, base, "account_changes")))
    # Work in exact decimals while merging, then return to cents.
    staged = copy.withColumn(
        "balance_cents", (F.col("balance_cents").cast("decimal(20,0)") / 100)
        .cast("decimal(14,2)")).withColumnRenamed("balance_cents", "balance")
    caught = ch.apply_states(staged, states)
    return caught.select(KEY, "email", "full_name", "status",
                         (F.col("balance") * 100).cast("long").alias("balance_cents"),
                         "updated_at")


def shard_report(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """Accounts per shard under the range and the hash scheme, with shares."""
    from opsframe.operators.sharding import assign_shards, shard_skew
    return shard_skew(assign_shards(_primary(spark, base).select(KEY), KEY, shards), shards)


RING_BEFORE = ("node-a", "node-b", "node-c")
RING_AFTER = ("node-a", "node-b", "node-c", "node-d")


def ring_rebalance_report(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that move when node-d joins a 100-virtual-node ring."""
    from opsframe.operators.sharding import ring_moves
    return ring_moves(_primary(spark, base).select(KEY), KEY, RING_BEFORE, RING_AFTER)


# DuckDB statements of what some of these jobs return, over the tables
# registered as views under their names.
BACKFILLED_BALANCES_SQL = """
SELECT r.account_id, r.email, r.display_name, r.status,
       COALESCE(r.balance, p.balance) AS balance, r.created_at, r.updated_at, r.notes, r.region
FROM accounts_replica r LEFT JOIN accounts_primary p USING (account_id)
"""

ERASED_ACCOUNTS_SQL = """
WITH s AS (SELECT DISTINCT account_id FROM account_changes WHERE op = 'delete')
SELECT p.account_id,
       CASE WHEN s.account_id IS NOT NULL THEN 'erased-' || p.account_id || '@invalid' ELSE p.email END AS email,
       CASE WHEN s.account_id IS NOT NULL THEN 'erased' ELSE p.display_name END AS display_name,
       p.status, p.balance, p.created_at, p.updated_at,
       CASE WHEN s.account_id IS NOT NULL THEN NULL ELSE p.notes END AS notes, p.region
FROM accounts_primary p LEFT JOIN s USING (account_id)
"""

REPLICA_ORPHANS_SQL = """
SELECT 'not_exists' AS form, account_id FROM accounts_replica r
WHERE NOT EXISTS (SELECT 1 FROM accounts_primary p WHERE p.account_id = r.account_id)
UNION ALL
SELECT 'not_in' AS form, account_id FROM accounts_replica
WHERE email NOT IN (SELECT email FROM accounts_primary)
"""

DELETED_ACCOUNTS_SQL = """
SELECT account_id, email, status FROM accounts_primary p
WHERE EXISTS (SELECT 1 FROM account_changes c WHERE c.account_id = p.account_id AND c.op = 'delete')
"""

ACCOUNT_CHANGE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM account_changes),
     a AS (SELECT account_id, count(*) AS changes, max(ts) AS last_change FROM c GROUP BY account_id)
SELECT p.account_id, p.status, COALESCE(a.changes, 0) AS changes, a.last_change
FROM accounts_primary p LEFT JOIN a USING (account_id)
"""

BALANCE_ROLLUP_SQL = """
SELECT CASE WHEN grouping(region) = 1 THEN '(all)' ELSE COALESCE(region, '(none)') END AS region_label,
       CASE WHEN grouping(status) = 1 THEN '(all)' ELSE COALESCE(status, '(none)') END AS status_label,
       count(*) AS accounts, sum(balance) AS balance
FROM accounts_primary GROUP BY ROLLUP (region, status)
"""

BALANCE_WINDOWS_SQL = """
SELECT account_id, region, balance,
       rank() OVER w AS rank, row_number() OVER w AS row_number,
       sum(balance) OVER (PARTITION BY region) AS region_total,
       lag(balance) OVER w AS prev_balance
FROM accounts_primary
WINDOW w AS (PARTITION BY region ORDER BY balance DESC, account_id)
"""

ACCOUNT_PAGES_SQL = """
SELECT 'keyset' AS page, account_id, status, row_number() OVER (ORDER BY status, account_id) AS position
FROM (SELECT account_id, status FROM accounts_primary
      WHERE (status, account_id) > ('active', 500) ORDER BY status, account_id LIMIT 50)
UNION ALL
SELECT 'offset' AS page, account_id, status, row_number() OVER (ORDER BY status, account_id) AS position
FROM (SELECT account_id, status FROM accounts_primary ORDER BY status, account_id LIMIT 50 OFFSET 100)
"""

PROJECTION_DIFFERENCES_SQL = """
(SELECT DISTINCT account_id, email, status, 'primary' AS side FROM accounts_primary
 EXCEPT SELECT account_id, email, status, 'primary' FROM accounts_replica)
UNION ALL
(SELECT DISTINCT account_id, email, status, 'replica' AS side FROM accounts_replica
 EXCEPT SELECT account_id, email, status, 'replica' FROM accounts_primary)
"""

CONFLICT_WINNERS_SQL = """
SELECT COALESCE(p.account_id, r.account_id) AS account_id,
       CASE WHEN r.account_id IS NULL THEN 'primary' WHEN p.account_id IS NULL THEN 'replica'
            WHEN epoch_us(p.updated_at) - epoch_us(r.updated_at) >= 1000000 THEN 'primary'
            WHEN epoch_us(r.updated_at) - epoch_us(p.updated_at) >= 1000000 THEN 'replica'
            ELSE 'none' END AS winner,
       p.updated_at AS src_updated_at, r.updated_at AS dst_updated_at
FROM accounts_primary p FULL JOIN accounts_replica r USING (account_id)
WHERE p.account_id IS NULL OR r.account_id IS NULL
   OR p.email IS DISTINCT FROM r.email OR p.display_name IS DISTINCT FROM r.display_name
   OR p.status IS DISTINCT FROM r.status OR p.balance IS DISTINCT FROM r.balance
   OR p.created_at IS DISTINCT FROM r.created_at OR p.updated_at IS DISTINCT FROM r.updated_at
   OR p.notes IS DISTINCT FROM r.notes OR p.region IS DISTINCT FROM r.region
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'accounts_primary' AS table_name, 'duplicate_key' AS rule,
       (SELECT count(*) - count(DISTINCT account_id) FROM accounts_primary) AS violations
UNION ALL SELECT 'accounts_replica', 'duplicate_key',
       (SELECT count(*) - count(DISTINCT account_id) FROM accounts_replica)
UNION ALL SELECT 'accounts_primary', 'null_balance', (SELECT count(*) FROM accounts_primary WHERE balance IS NULL)
UNION ALL SELECT 'accounts_replica', 'null_balance', (SELECT count(*) FROM accounts_replica WHERE balance IS NULL)
UNION ALL SELECT 'accounts_primary', 'bad_status',
       (SELECT count(*) FROM accounts_primary WHERE status IS NULL OR status NOT IN ('active', 'suspended', 'closed'))
UNION ALL SELECT 'accounts_replica', 'bad_status',
       (SELECT count(*) FROM accounts_replica WHERE status IS NULL OR status NOT IN ('active', 'suspended', 'closed'))
UNION ALL SELECT 'account_changes', 'orphan_change',
       (SELECT count(*) FROM account_changes c WHERE op IN ('update', 'delete')
          AND NOT EXISTS (SELECT 1 FROM accounts_primary p WHERE p.account_id = c.account_id))
"""


def restored_accounts(spark: SparkSession, base: str, start: datetime = datetime(2024, 3, 8, tzinfo=timezone.utc),
                      end: datetime = datetime(2024, 3, 9, tzinfo=timezone.utc)) -> DataFrame:
    """Accounts lost to the deletes of an accident, as they stood just before.

    The restored rows are written to a table of their own, and the accounts table,
    with all later changes and these rows, to another one beside it.
    """
    root = run_dir(spark, "restored-accounts")
    accounts, changes = read_table(spark, base, "accounts_primary"), read_table(spark, base, "account_changes")
    lost = ch.removed_rows(accounts, changes).where((F.col("deleted_at") >= F.lit(start)) & (F.col("deleted_at") < F.lit(end)))
    lost.write.parquet(f"{root}/restored")
    restored = spark.read.parquet(f"{root}/restored")
    current = ch.apply_states(accounts, ch.key_states(ch.valid_changes(changes)))
    current.unionByName(restored.drop("deleted_at")).write.parquet(f"{root}/accounts")
    return restored
