"""Reports that are delivered as files: what was written reads back as what the report returned."""

import glob

import pytest

from storeledger.plans import billing, catalog, compliance, helpdesk

REPORTS = {
    billing.invoice_lines: ";", billing.revenue_ledger: ";", billing.unbilled_orders: ";", billing.vat_check_queue: ";", billing.reverse_charge_refunds: ";",
    catalog.catalog_price_lookup: ",", catalog.replenishment_plan: None, catalog.stockout_forecast: ",", catalog.transport_incidence: None,
    compliance.customs_codes: ",", compliance.weee_net_sales: None, helpdesk.ticket_thread_flatten: None,
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_delivery_reads_back(spark, sf_small, report):
    folders = f"{spark.conf.get('spark.checkpoint.dir')}/deliveries/{report.__name__}/*"
    before = set(glob.glob(folders))
    rows = report(spark, sf_small)
    (folder,) = set(glob.glob(folders)) - before
    files = glob.glob(f"{folder}/**/part-*", recursive=True)
    if files and ".csv" in files[0]:
        found = spark.read.options(header=True, sep=REPORTS[report] or ",", multiLine=True, escape='"').csv(folder)
    else:
        found = spark.read.parquet(folder)
    wanted = rows.filter("order_qty > 0") if report is catalog.replenishment_plan else rows
    key = next((c for c in ("line_id", "id", "thread_id") if c in rows.columns), rows.columns[0])
    assert sorted(str(r[0]) for r in found.select(key).collect()) == sorted(str(r[0]) for r in wanted.select(key).collect())
