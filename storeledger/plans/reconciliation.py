"""Payment reconciliation: the receivables ledger matched against provider statements.

Every matcher returns (doc_id, gateway, collected, fee). Statement lines are
aggregated per matching key before the join (map-side partial sums absorb
hot keys), and allocation to "the order's first document" is a per-key
min_by, so no step collects a group or pairs all rows of a key. The date
tolerance match explodes each statement line into its seven candidate days
and equi-joins on (amount, day) instead of a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as E
from ..functions import sql as S
from ..operators.relational import with_scalars
from ..session import materialize, new_run_dir
from ..sources.statements import read_statements, read_typed_statements, typed_statements, write_statements
from ..sources.tables import Tables

START = dt.date(2026, 3, 1)
END = dt.date(2026, 3, 31)
WALLET_CHECKOUT = "Pagamento Express Checkout"


# ----------------------------------------------------------- receivables_ledger

def receivables_ledger_of(docs: DataFrame, orders: DataFrame, start: dt.date = START,
                          end: dt.date = END) -> DataFrame:
    d = docs.filter(~F.col("is_deleted") & F.col("doc_date").between(F.lit(start), F.lit(end)))
    o = orders.filter(F.col("channel_id").isin(1, 2)).select(
        F.col("id").alias("order_id"), F.col("number").alias("o_number"), "source_id", "channel_id",
        F.lower(F.trim("customer_email")).alias("customer_email"),
        F.trim("payment_method").alias("method"))
    j = d.join(o, "order_id")
    return j.select(
        F.col("id").alias("doc_id"), "full_number", "doc_date", "type_id", "order_id",
        F.col("o_number").alias("order_number"), "source_id", "customer_email", "channel_id", "method",
        E.payment_family("method").alias("family"), E.money(E.signed_amount("total")).alias("gross"))


def receivables_ledger(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Signed ledger of site and manual-order documents with the payment family."""
    t = Tables(spark, data_dir)
    return receivables_ledger_of(t.billing_docs, t.sales_orders, start, end)


_LEDGER_CTE = f"""
ledger AS (
  SELECT d.id AS doc_id, d.full_number, d.doc_date, d.type_id, d.order_id, o.number AS order_number, o.source_id,
    lower(trim(o.customer_email)) AS customer_email, o.channel_id, trim(o.payment_method) AS method,
    {S.family('o.payment_method')} AS family,
    (CASE WHEN d.type_id IN (2, 4) THEN -abs(d.total) ELSE d.total END)::DECIMAL(18,2) AS gross
  FROM billing_docs d JOIN sales_orders o ON d.order_id = o.id
  WHERE NOT d.is_deleted AND d.doc_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' AND o.channel_id IN (1, 2)
)"""

RECEIVABLES_LEDGER_SQL = f"WITH {_LEDGER_CTE} SELECT * FROM ledger"

_STATEMENT_CTE = """
st AS (
  SELECT file_name, row_no, source, txn_code, row_type,
    CASE source WHEN 'card' THEN try_strptime(trim(booked_text), '%Y-%m-%d %H:%M:%S')::DATE
                WHEN 'paylater' THEN try_strptime(trim(booked_text), '%Y-%m-%d')::DATE
                WHEN 'wallet' THEN try_strptime(trim(booked_text), '%d/%m/%Y')::DATE
                WHEN 'bank' THEN try_strptime(trim(booked_text), '%d/%m/%Y')::DATE END AS booked_date,
    TRY_CAST(CASE WHEN trim(amount_text) = '' THEN NULL WHEN source IN ('wallet', 'bank')
         THEN replace(replace(trim(amount_text), '.', ''), ',', '.') ELSE trim(amount_text) END AS DECIMAL(18,2)) AS amount,
    TRY_CAST(CASE WHEN trim(fee_text) = '' THEN NULL WHEN source IN ('wallet', 'bank')
         THEN replace(replace(trim(fee_text), '.', ''), ',', '.') ELSE trim(fee_text) END AS DECIMAL(18,2)) AS fee,
    CASE WHEN source = 'card' AND TRY_CAST(trim(order_ref) AS DECIMAL(38,6)) = floor(TRY_CAST(trim(order_ref) AS DECIMAL(38,6)))
         THEN TRY_CAST(trim(order_ref) AS DECIMAL(38,6))::BIGINT END AS order_id,
    CASE WHEN source = 'paylater' THEN trim(order_ref)
         WHEN source = 'bank' THEN nullif(regexp_extract(description, '(^|[^0-9])(7[0-9]{11})([^0-9]|$)', 2), '') END AS order_number,
    payer_name, lower(trim(payer_email)) AS email
  FROM (SELECT DISTINCT * FROM payment_statements)
), typed AS (SELECT * FROM st WHERE amount IS NOT NULL AND booked_date IS NOT NULL)"""


# -------------------------------------------------------------- statement_ingest

def statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable statement line once, typed; unreadable lines go to the quarantine."""
    run = new_run_dir(spark, "statement_ingest")
    write_statements(read_statements(spark, f"{data_dir}/payment_statements.parquet"), f"{run}/typed", f"{run}/quarantine")
    return read_typed_statements(spark, f"{run}/typed")


STATEMENT_INGEST_SQL = f"WITH {_STATEMENT_CTE} SELECT * FROM typed"


# ------------------------------------------------------------------- allocation

def allocate(ledger: DataFrame, collected: DataFrame, key: str, gateway: str) -> DataFrame:
    """Put each key's collected and fee on its first debit document (else first document).

    ``collected`` has one row per key with columns collected, fee. Other
    documents of the key get 0 and 0.
    """
    docs = ledger.filter(F.col(key).isNotNull())
    first = docs.groupBy(key).agg(F.min_by("doc_id", F.struct(
        (~E.is_debit_doc()).alias("not_debit"), F.col("doc_date"), F.col("doc_id"))).alias("first_doc"))
    matched = docs.select("doc_id", key).join(collected, key).join(first, key)
    is_first = F.col("doc_id") == F.col("first_doc")
    zero = F.lit(0).cast("decimal(18,2)")
    return matched.select(
        "doc_id", F.lit(gateway).alias("gateway"),
        F.when(is_first, E.money("collected")).otherwise(zero).alias("collected"),
        F.when(is_first, E.money("fee")).otherwise(zero).alias("fee"))


def _statements(t: Tables) -> DataFrame:
    return typed_statements(t.payment_statements)


def _ledger(t: Tables) -> DataFrame:
    return receivables_ledger_of(t.billing_docs, t.sales_orders)


# ---------------------------------------------------------- match_card_gateway

def card_matches(ledger: DataFrame, st: DataFrame) -> DataFrame:
    card = st.filter((F.col("source") == "card") & F.col("row_type").isin("Pagamento", "Rimborso")
                     & F.col("order_id").isNotNull())
    per = card.groupBy(F.col("order_id").alias("source_id")).agg(
        F.sum("amount").alias("collected"), F.coalesce(F.sum("fee"), F.lit(0)).alias("fee"))
    return allocate(ledger, per, "source_id", "card")


def match_card_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card payments and refunds matched through the storefront order id."""
    t = Tables(spark, data_dir)
    return card_matches(_ledger(t), _statements(t))


_ALLOC_SQL = """
SELECT l.doc_id, '{gw}' AS gateway,
  CASE WHEN l.doc_id = f.first_doc THEN c.collected ELSE 0 END::DECIMAL(18,2) AS collected,
  CASE WHEN l.doc_id = f.first_doc THEN c.fee ELSE 0 END::DECIMAL(18,2) AS fee
FROM {docs} l JOIN {per} c ON l.{key} = c.k
JOIN (SELECT {key} AS k, arg_min(doc_id, (type_id NOT IN (1, 3), doc_date, doc_id)) AS first_doc
      FROM {docs} WHERE {key} IS NOT NULL GROUP BY {key}) f ON l.{key} = f.k
"""

MATCH_CARD_GATEWAY_SQL = f"""WITH {_LEDGER_CTE}, {_STATEMENT_CTE},
c AS (SELECT order_id AS k, sum(amount) AS collected, coalesce(sum(fee), 0) AS fee FROM typed
      WHERE source = 'card' AND row_type IN ('Pagamento', 'Rimborso') AND order_id IS NOT NULL GROUP BY order_id)
{_ALLOC_SQL.format(gw='card', key='source_id', per='c', docs='ledger')}"""


# ------------------------------------------------------------- match_pay_later

def pay_later_matches(ledger: DataFrame, st: DataFrame) -> DataFrame:
    pl = st.filter((F.col("source") == "paylater") & F.col("order_number").isNotNull()
                   & (F.col("order_number") != ""))
    per = pl.groupBy("order_number").agg(
        F.coalesce(F.sum(F.when(F.col("row_type").isin("SALE", "RETURN"), F.col("amount"))), F.lit(0)).alias("collected"),
        F.coalesce(F.sum(F.when(F.col("row_type") == "FEE", F.col("amount"))), F.lit(0)).alias("fee"))
    return allocate(ledger, per, "order_number", "paylater")


def match_pay_later(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay-later sales, returns and fees matched by order number."""
    t = Tables(spark, data_dir)
    return pay_later_matches(_ledger(t), _statements(t))


MATCH_PAY_LATER_SQL = f"""WITH {_LEDGER_CTE}, {_STATEMENT_CTE},
c AS (SELECT order_number AS k, coalesce(sum(amount) FILTER (WHERE row_type IN ('SALE', 'RETURN')), 0) AS collected,
        coalesce(sum(amount) FILTER (WHERE row_type = 'FEE'), 0) AS fee
      FROM typed WHERE source = 'paylater' AND order_number IS NOT NULL AND order_number <> '' GROUP BY order_number)
{_ALLOC_SQL.format(gw='paylater', key='order_number', per='c', docs='ledger')}"""


# ------------------------------------------------------------ wallet matching

def _wallet_lines(st: DataFrame) -> DataFrame:
    return st.filter((F.col("source") == "wallet") & (F.col("row_type") == WALLET_CHECKOUT))


def _wallet_docs(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("family") == "wallet")


def identity_candidates(ledger: DataFrame, st: DataFrame) -> DataFrame:
    """Wallet lines beside the one document they may take among those of equal payer and amount.

    Only the greatest doc_id of a payer and amount can win, so the others
    never enter the join; ``documents`` says how many there are.
    """
    lines = _wallet_lines(st).filter(F.col("email").isNotNull()).select(
        "file_name", "row_no", "txn_code", "amount", "fee", "email", F.abs("amount").alias("abs_amount"))
    docs = (_wallet_docs(ledger).filter(F.col("customer_email").isNotNull())
            .groupBy(F.col("customer_email").alias("email"), F.abs("gross").alias("abs_amount"))
            .agg(F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("documents")))
    return lines.join(docs, ["email", "abs_amount"])


def _two_pass(pairs: DataFrame, first_order: list, extra: list[str]) -> DataFrame:
    """Each line keeps its best document; then each document keeps its smallest txn_code."""
    line_key = ["file_name", "row_no"]
    kept = pairs.groupBy(*line_key).agg(F.min_by(F.struct("doc_id", "txn_code", "amount", "fee", *extra),
                                                 F.struct(*first_order)).alias("k")).select(*line_key, "k.*")
    best = kept.groupBy("doc_id").agg(F.min_by(F.struct("txn_code", "amount", "fee", *extra),
                                               F.struct("txn_code", "file_name", "row_no")).alias("k"))
    return best.select("doc_id", "k.*")


def wallet_identity_matches(ledger: DataFrame, st: DataFrame) -> DataFrame:
    kept = _two_pass(identity_candidates(ledger, st), [(-F.col("doc_id")).alias("neg_doc")], [])
    return kept.select("doc_id", "txn_code", F.lit("wallet").alias("gateway"),
                       E.money(F.abs("amount")).alias("collected"), E.money(F.abs("fee")).alias("fee"))


def match_wallet_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet checkouts matched by payer e-mail and exact amount."""
    t = Tables(spark, data_dir)
    return wallet_identity_matches(_ledger(t), _statements(t))


_WALLET_CTE = """
wl AS (SELECT * FROM typed WHERE source = 'wallet' AND row_type = 'Pagamento Express Checkout'),
wd AS (SELECT * FROM ledger WHERE family = 'wallet')"""

_IDENTITY_PAIRS = """
ip AS (SELECT wl.file_name, wl.row_no, wl.txn_code, wl.amount, wl.fee, wd.doc_id
       FROM wl JOIN wd ON wl.email = wd.customer_email AND abs(wl.amount) = abs(wd.gross))"""

MATCH_WALLET_IDENTITY_SQL = f"""WITH {_LEDGER_CTE}, {_STATEMENT_CTE}, {_WALLET_CTE}, {_IDENTITY_PAIRS},
p1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, row_no ORDER BY doc_id DESC) AS r FROM ip) WHERE r = 1),
p2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY txn_code, file_name, row_no) AS r2 FROM p1) WHERE r2 = 1)
SELECT doc_id, txn_code, 'wallet' AS gateway, abs(amount)::DECIMAL(18,2) AS collected, abs(fee)::DECIMAL(18,2) AS fee FROM p2
"""


def nearest_candidates(ledger: DataFrame, st: DataFrame, days: int = 3) -> DataFrame:
    """Wallet lines beside one document per date they may take among those of equal amount.

    Of the documents of one amount and date only the smallest doc_id can win;
    ``documents`` says how many there are.
    """
    lines = _wallet_lines(st).select(
        "file_name", "row_no", "txn_code", "amount", "fee", "booked_date", F.abs("amount").alias("abs_amount"))
    # Each line is offered on the 2*days+1 document dates it may match: a bounded fan-out.
    lines = lines.withColumn("doc_date", F.explode(F.sequence(
        F.date_sub("booked_date", days), F.date_add("booked_date", days))))
    docs = _wallet_docs(ledger).groupBy("doc_date", F.abs("gross").alias("abs_amount")).agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("documents"))
    pairs = lines.join(docs, ["abs_amount", "doc_date"])
    return pairs.withColumn("day_gap", F.abs(F.datediff("booked_date", "doc_date")).cast("int"))


def wallet_nearest_matches(ledger: DataFrame, st: DataFrame, days: int = 3) -> DataFrame:
    kept = _two_pass(nearest_candidates(ledger, st, days), ["day_gap", "doc_id"], ["day_gap"])
    return kept.select("doc_id", "txn_code", F.lit("wallet").alias("gateway"),
                       E.money(F.abs("amount")).alias("collected"), E.money(F.abs("fee")).alias("fee"), "day_gap")


def match_wallet_nearest(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Wallet payments matched one to one to equal-amount documents by nearest date."""
    t = Tables(spark, data_dir)
    return wallet_nearest_matches(_ledger(t), _statements(t), days)


_NEAREST_PAIRS = """
np AS (SELECT wl.file_name, wl.row_no, wl.txn_code, wl.amount, wl.fee, wd.doc_id,
         abs(wl.booked_date - wd.doc_date)::INT AS day_gap
       FROM wl JOIN wd ON abs(wl.amount) = abs(wd.gross) AND abs(wl.booked_date - wd.doc_date) <= 3)"""

MATCH_WALLET_NEAREST_SQL = f"""WITH {_LEDGER_CTE}, {_STATEMENT_CTE}, {_WALLET_CTE}, {_NEAREST_PAIRS},
p1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, row_no ORDER BY day_gap, doc_id) AS r FROM np) WHERE r = 1),
p2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY txn_code, file_name, row_no) AS r2 FROM p1) WHERE r2 = 1)
SELECT doc_id, txn_code, 'wallet' AS gateway, abs(amount)::DECIMAL(18,2) AS collected,
  abs(fee)::DECIMAL(18,2) AS fee, day_gap FROM p2
"""


# --------------------------------------------------------- match_bank_transfers

def bank_matches(ledger: DataFrame, st: DataFrame) -> DataFrame:
    bank = st.filter((F.col("source") == "bank") & (F.col("amount") > 0) & F.col("order_number").isNotNull())
    per = bank.groupBy("order_number").agg(F.sum("amount").alias("collected"), F.lit(0).alias("fee"))
    return allocate(ledger, per, "order_number", "bank")


def match_bank_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming transfers matched through the order number in the transfer text."""
    t = Tables(spark, data_dir)
    return bank_matches(_ledger(t), _statements(t))


MATCH_BANK_TRANSFERS_SQL = f"""WITH {_LEDGER_CTE}, {_STATEMENT_CTE},
c AS (SELECT order_number AS k, sum(amount) AS collected, 0 AS fee FROM typed
      WHERE source = 'bank' AND amount > 0 AND order_number IS NOT NULL GROUP BY order_number)
{_ALLOC_SQL.format(gw='bank', key='order_number', per='c', docs='ledger')}"""


# -------------------------------------------------------- payment_reconciliation

def reconcile(ledger: DataFrame, st: DataFrame) -> DataFrame:
    """Ledger through card, pay-later and wallet-identity matching (amounts add up),
    then bank transfers and nearest-date wallet matching for documents still open.

    Payments already used by the identity match are not offered again to the
    nearest-date match.
    """
    # The ledger and the typed statements feed every matcher; write each once.
    ledger, st = materialize(ledger), materialize(st)
    identity = wallet_identity_matches(ledger, st)
    adding = (card_matches(ledger, st)
              .unionByName(pay_later_matches(ledger, st))
              .unionByName(identity.drop("txn_code")))
    added = adding.groupBy("doc_id").agg(
        F.sum("collected").alias("collected"), F.sum("fee").alias("fee"),
        F.max_by("gateway", F.when(F.col("gateway") == "card", 1)
                 .when(F.col("gateway") == "paylater", 2).otherwise(3)).alias("gateway"))
    # The first stage feeds both the open documents and the final result.
    stage1 = materialize(ledger.join(added, "doc_id", "left"))
    open_docs = stage1.filter(F.col("gateway").isNull()).drop("collected", "fee", "gateway")
    bank = bank_matches(open_docs, st)
    used = identity.select("txn_code")
    st_left = st.join(used, "txn_code", "left_anti")
    still_open = open_docs.join(bank.select("doc_id"), "doc_id", "left_anti")
    nearest = wallet_nearest_matches(still_open, st_left).drop("txn_code", "day_gap")
    filled = bank.unionByName(nearest)
    out = stage1.join(filled.select("doc_id", F.col("gateway").alias("g2"), F.col("collected").alias("c2"),
                                    F.col("fee").alias("f2")), "doc_id", "left")
    zero = F.lit(0).cast("decimal(18,2)")
    out = out.select(
        "doc_id", "full_number", "doc_date", "type_id", "order_number", "family", "gross",
        F.coalesce("gateway", "g2").alias("gateway"),
        E.money(F.coalesce("collected", "c2", zero)).alias("collected"),
        E.money(F.coalesce("fee", "f2", zero)).alias("fee"))
    return out.withColumn("net", E.money(F.col("collected") - F.col("fee"))).withColumn(
        "outstanding", E.money(F.col("gross") - F.col("collected")))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly reconciliation: collected, fee, net and outstanding per ledger document."""
    t = Tables(spark, data_dir)
    return reconcile(_ledger(t), _statements(t))


PAYMENT_RECONCILIATION_SQL = f"""WITH {_LEDGER_CTE}, {_STATEMENT_CTE}, {_WALLET_CTE}, {_IDENTITY_PAIRS},
cc AS (SELECT order_id AS k, sum(amount) AS collected, coalesce(sum(fee), 0) AS fee FROM typed
       WHERE source = 'card' AND row_type IN ('Pagamento', 'Rimborso') AND order_id IS NOT NULL GROUP BY order_id),
card AS ({_ALLOC_SQL.format(gw='card', key='source_id', per='cc', docs='ledger')}),
pc AS (SELECT order_number AS k, coalesce(sum(amount) FILTER (WHERE row_type IN ('SALE', 'RETURN')), 0) AS collected,
         coalesce(sum(amount) FILTER (WHERE row_type = 'FEE'), 0) AS fee
       FROM typed WHERE source = 'paylater' AND order_number IS NOT NULL AND order_number <> '' GROUP BY order_number),
pay AS ({_ALLOC_SQL.format(gw='paylater', key='order_number', per='pc', docs='ledger')}),
i1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, row_no ORDER BY doc_id DESC) AS r FROM ip) WHERE r = 1),
i2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY txn_code, file_name, row_no) AS r2 FROM i1) WHERE r2 = 1),
ident AS (SELECT doc_id, txn_code, 'wallet' AS gateway, abs(amount)::DECIMAL(18,2) AS collected, abs(fee)::DECIMAL(18,2) AS fee FROM i2),
adding AS (SELECT doc_id, gateway, collected, fee FROM card UNION ALL SELECT doc_id, gateway, collected, fee FROM pay
           UNION ALL SELECT doc_id, gateway, collected, fee FROM ident),
added AS (SELECT doc_id, sum(collected) AS collected, sum(fee) AS fee,
            arg_max(gateway, CASE gateway WHEN 'card' THEN 1 WHEN 'paylater' THEN 2 ELSE 3 END) AS gateway
          FROM adding GROUP BY doc_id),
stage1 AS (SELECT l.*, a.collected, a.fee, a.gateway FROM ledger l LEFT JOIN added a ON a.doc_id = l.doc_id),
od AS (SELECT * EXCLUDE (collected, fee, gateway) FROM stage1 WHERE gateway IS NULL),
bc AS (SELECT order_number AS k, sum(amount) AS collected, 0 AS fee FROM typed
       WHERE source = 'bank' AND amount > 0 AND order_number IS NOT NULL GROUP BY order_number),
bank AS ({_ALLOC_SQL.format(gw='bank', key='order_number', per='bc', docs='od')}),
wl2 AS (SELECT * FROM wl WHERE NOT EXISTS (SELECT 1 FROM ident i WHERE i.txn_code = wl.txn_code)),
wd2 AS (SELECT * FROM od WHERE family = 'wallet' AND doc_id NOT IN (SELECT doc_id FROM bank)),
np2 AS (SELECT wl2.file_name, wl2.row_no, wl2.txn_code, wl2.amount, wl2.fee, wd2.doc_id,
          abs(wl2.booked_date - wd2.doc_date)::INT AS day_gap
        FROM wl2 JOIN wd2 ON abs(wl2.amount) = abs(wd2.gross) AND abs(wl2.booked_date - wd2.doc_date) <= 3),
n1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, row_no ORDER BY day_gap, doc_id) AS r FROM np2) WHERE r = 1),
n2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY txn_code, file_name, row_no) AS r2 FROM n1) WHERE r2 = 1),
filled AS (SELECT doc_id, gateway, collected, fee FROM bank
           UNION ALL SELECT doc_id, 'wallet', abs(amount)::DECIMAL(18,2), abs(fee)::DECIMAL(18,2) FROM n2),
fin AS (SELECT s.doc_id, s.full_number, s.doc_date, s.type_id, s.order_number, s.family, s.gross,
          coalesce(s.gateway, f.gateway) AS gateway, coalesce(s.collected, f.collected, 0)::DECIMAL(18,2) AS collected,
          coalesce(s.fee, f.fee, 0)::DECIMAL(18,2) AS fee
        FROM stage1 s LEFT JOIN filled f ON f.doc_id = s.doc_id)
SELECT *, (collected - fee)::DECIMAL(18,2) AS net, (gross - collected)::DECIMAL(18,2) AS outstanding FROM fin
"""


# ------------------------------------------------------------- match_diagnostics

def match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of payments, documents, candidate and kept pairs for both wallet strategies."""
    t = Tables(spark, data_dir)
    ledger, st = materialize(_ledger(t)), materialize(_statements(t))
    base = with_scalars(_wallet_lines(st).agg(F.count(F.lit(1)).alias("payments")),
                        _wallet_docs(ledger).agg(F.count(F.lit(1)).alias("documents")))

    def row(name, candidates, kept):
        counts = with_scalars(candidates.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("raw_pairs")),
            kept.agg(F.count(F.lit(1)).alias("kept_pairs")))
        return with_scalars(base, counts).select(F.lit(name).alias("strategy"), "payments", "documents",
                                             "raw_pairs", "kept_pairs")

    return (row("identity", identity_candidates(ledger, st), wallet_identity_matches(ledger, st))
            .unionByName(row("nearest", nearest_candidates(ledger, st), wallet_nearest_matches(ledger, st))))


MATCH_DIAGNOSTICS_SQL = f"""WITH {_LEDGER_CTE}, {_STATEMENT_CTE}, {_WALLET_CTE}, {_IDENTITY_PAIRS}, {_NEAREST_PAIRS},
i1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, row_no ORDER BY doc_id DESC) AS r FROM ip) WHERE r = 1),
i2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY txn_code, file_name, row_no) AS r2 FROM i1) WHERE r2 = 1),
n1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, row_no ORDER BY day_gap, doc_id) AS r FROM np) WHERE r = 1),
n2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY txn_code, file_name, row_no) AS r2 FROM n1) WHERE r2 = 1)
SELECT 'identity' AS strategy, (SELECT count(*) FROM wl) AS payments, (SELECT count(*) FROM wd) AS documents,
  (SELECT count(*) FROM ip) AS raw_pairs, (SELECT count(*) FROM i2) AS kept_pairs
UNION ALL
SELECT 'nearest', (SELECT count(*) FROM wl), (SELECT count(*) FROM wd), (SELECT count(*) FROM np), (SELECT count(*) FROM n2)
"""


# --------------------------------------------------------------- revenue_tie_out

def revenue_tie_out(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Signed gross per payment method from lines, headers and the ledger, with differences."""
    t = Tables(spark, data_dir)
    docs = t.billing_docs.filter(~F.col("is_deleted") & F.col("doc_date").between(F.lit(start), F.lit(end)))
    methods = t.sales_orders.select(F.col("id").alias("order_id"),
                                    F.lower(F.trim("payment_method")).alias("method"))
    docs = docs.join(methods, "order_id", "left")
    headers = docs.select("method", E.signed_amount("total").alias("header_gross"))
    lines = (t.billing_lines.filter(~F.col("is_deleted"))
             .join(docs.select(F.col("id").alias("document_id"), "type_id", "method"), "document_id")
             .select("method", E.signed_amount("gross").alias("lines_gross")))
    ledger = receivables_ledger_of(t.billing_docs, t.sales_orders, start, end).select(
        F.lower(F.col("method")).alias("method"), F.col("gross").alias("ledger_gross"))
    # Union, then one aggregate: a null method stays its own group without a null-safe join.
    zero = F.lit(None).cast("decimal(18,4)")
    allrows = (headers.select("method", "header_gross", zero.alias("lines_gross"), zero.alias("ledger_gross"))
               .unionByName(lines.select("method", zero.alias("header_gross"), "lines_gross", zero.alias("ledger_gross")))
               .unionByName(ledger.select("method", zero.alias("header_gross"), zero.alias("lines_gross"),
                                          F.col("ledger_gross").cast("decimal(18,4)"))))
    per = allrows.groupBy("method").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                          for c in ("lines_gross", "header_gross", "ledger_gross")])
    return per.select(
        "method", E.money("lines_gross").alias("lines_gross"), E.money("header_gross").alias("header_gross"),
        E.money("ledger_gross").alias("ledger_gross"),
        E.money(F.col("lines_gross") - F.col("header_gross")).alias("diff_lines"),
        E.money(F.col("ledger_gross") - F.col("header_gross")).alias("diff_ledger"))


REVENUE_TIE_OUT_SQL = f"""WITH {_LEDGER_CTE},
d AS (SELECT d.*, lower(trim(o.payment_method)) AS method FROM billing_docs d LEFT JOIN sales_orders o ON d.order_id = o.id
      WHERE NOT d.is_deleted AND d.doc_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'),
u AS (
  SELECT method, CASE WHEN type_id IN (2, 4) THEN -abs(total) ELSE total END AS hg, NULL AS lg, NULL AS eg FROM d
  UNION ALL SELECT d.method, NULL, CASE WHEN d.type_id IN (2, 4) THEN -abs(bl.gross) ELSE bl.gross END, NULL
    FROM billing_lines bl JOIN d ON bl.document_id = d.id WHERE NOT bl.is_deleted
  UNION ALL SELECT lower(method), NULL, NULL, gross FROM ledger
), g AS (SELECT method, coalesce(sum(lg), 0) AS lg, coalesce(sum(hg), 0) AS hg, coalesce(sum(eg), 0) AS eg FROM u GROUP BY method)
SELECT method, lg::DECIMAL(18,2) AS lines_gross, hg::DECIMAL(18,2) AS header_gross, eg::DECIMAL(18,2) AS ledger_gross,
  (lg - hg)::DECIMAL(18,2) AS diff_lines, (eg - hg)::DECIMAL(18,2) AS diff_ledger FROM g
"""


# ------------------------------------------------------- payment_document_status

def payment_document_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each card payment: its order and whether a valid numbered debit document exists."""
    t = Tables(spark, data_dir)
    pays = _statements(t).filter((F.col("source") == "card") & (F.col("row_type") == "Pagamento")).select(
        "file_name", "row_no", "txn_code", F.col("order_id").alias("ref_order_id"))
    orders = t.sales_orders
    by_txn = (orders.select(F.col("id").alias("oid"), F.explode("transaction_codes").alias("txn_code"))
              .groupBy("txn_code").agg(F.min("oid").alias("txn_order")))
    by_source = (orders.filter(F.col("source_id").isNotNull())
                 .groupBy(F.col("source_id").alias("ref_order_id")).agg(F.min("id").alias("src_order")))
    p = pays.join(by_txn, "txn_code", "left").join(by_source, "ref_order_id", "left")
    p = materialize(p.withColumn("order_id", F.coalesce("txn_order", "src_order")))
    numbers = orders.select(F.col("id").alias("order_id"), F.col("number").alias("order_number"))
    docs = (t.billing_docs.filter(E.is_debit_doc() & E.is_valid_doc() & F.col("number").isNotNull())
            .join(p.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id").agg(F.max("doc_date").alias("last_doc_date"),
                                     _ordered("full_number", "id", ", ").alias("doc_numbers"),
                                     F.sum("total").alias("doc_total")))
    p = p.join(numbers, "order_id", "left").join(docs, "order_id", "left")
    status = (F.when(F.col("order_id").isNull(), "not found")
              .when(F.col("doc_numbers").isNull() & F.col("doc_total").isNull(), "to issue").otherwise("issued"))
    return p.select("file_name", "row_no", "txn_code", "order_id", "order_number", "last_doc_date",
                    "doc_numbers", E.money("doc_total").alias("doc_total"), status.alias("status"))


def _ordered(value, order, sep):
    from ..operators.relational import ordered_list
    return ordered_list(value, order, sep)


PAYMENT_DOCUMENT_STATUS_SQL = f"""WITH {_STATEMENT_CTE},
p AS (SELECT file_name, row_no, txn_code, order_id AS ref FROM typed WHERE source = 'card' AND row_type = 'Pagamento'),
bt AS (SELECT tc AS txn_code, min(id) AS oid FROM (SELECT id, unnest(transaction_codes) AS tc FROM sales_orders) GROUP BY tc),
bs AS (SELECT source_id, min(id) AS oid FROM sales_orders WHERE source_id IS NOT NULL GROUP BY source_id),
d AS (SELECT order_id, max(doc_date) AS last_doc_date, string_agg(full_number, ', ' ORDER BY id) AS doc_numbers,
        sum(total) AS doc_total FROM billing_docs
      WHERE type_id IN (1, 3) AND state NOT IN ('00', '80') AND number IS NOT NULL GROUP BY order_id),
j AS (SELECT p.*, coalesce(bt.oid, bs.oid) AS order_id FROM p LEFT JOIN bt ON p.txn_code = bt.txn_code
      LEFT JOIN bs ON p.ref = bs.source_id)
SELECT j.file_name, j.row_no, j.txn_code, j.order_id, o.number AS order_number, d.last_doc_date, d.doc_numbers,
  d.doc_total::DECIMAL(18,2) AS doc_total,
  CASE WHEN j.order_id IS NULL THEN 'not found' WHEN d.order_id IS NULL THEN 'to issue' ELSE 'issued' END AS status
FROM j LEFT JOIN sales_orders o ON j.order_id = o.id LEFT JOIN d ON j.order_id = d.order_id
"""


# ----------------------------------------------------- payment_document_variance

def payment_document_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card payment against its order total and issued documents, with the issue lag."""
    t = Tables(spark, data_dir)
    pays = _statements(t).filter((F.col("source") == "card") & (F.col("row_type") == "Pagamento")).select(
        "file_name", "row_no", F.col("order_id").alias("source_id"), "amount", "booked_date")
    orders = (t.sales_orders.filter(F.col("source_id").isNotNull()).groupBy("source_id")
              .agg(F.min_by(F.struct(F.col("id").alias("order_id"), F.col("total").alias("order_total")),
                            F.col("id")).alias("o")).select("source_id", "o.*"))
    # Documents are summed per order before the join, so they never repeat a payment line.
    docs = (t.billing_docs.filter(~F.col("is_deleted")).groupBy("order_id")
            .agg(F.sum(E.signed_amount("total")).alias("docs_total"), F.min("doc_date").alias("first_doc_date")))
    p = pays.join(orders, "source_id", "left").join(docs, "order_id", "left")
    return p.select(
        "file_name", "row_no", "order_id", E.money("amount").alias("amount"),
        E.money("order_total").alias("order_total"), E.money("docs_total").alias("docs_total"),
        E.money(F.col("docs_total") - F.col("amount")).alias("diff"),
        F.datediff("first_doc_date", "booked_date").cast("int").alias("lag_days"))


PAYMENT_DOCUMENT_VARIANCE_SQL = f"""WITH {_STATEMENT_CTE},
p AS (SELECT file_name, row_no, order_id AS ref, amount, booked_date FROM typed WHERE source = 'card' AND row_type = 'Pagamento'),
o AS (SELECT source_id, arg_min(id, id) AS order_id, arg_min(total, id) AS order_total FROM sales_orders
      WHERE source_id IS NOT NULL GROUP BY source_id),
d AS (SELECT order_id, sum(CASE WHEN type_id IN (2, 4) THEN -abs(total) ELSE total END) AS docs_total,
        min(doc_date) AS fd FROM billing_docs WHERE NOT is_deleted GROUP BY order_id)
SELECT p.file_name, p.row_no, o.order_id, p.amount::DECIMAL(18,2) AS amount, o.order_total::DECIMAL(18,2) AS order_total,
  d.docs_total::DECIMAL(18,2) AS docs_total, (d.docs_total - p.amount)::DECIMAL(18,2) AS diff,
  (d.fd - p.booked_date)::INT AS lag_days
FROM p LEFT JOIN o ON p.ref = o.source_id LEFT JOIN d ON o.order_id = d.order_id
"""
