"""The digest run gives, section by section, the same rows as each report run on its own."""

import math

import pytest

from storeledger.plans import revenue


def _rows(df):
    return sorted((r.label, r.metric, None if r.value is None or math.isnan(r.value) else round(r.value, 6))
                  for r in df.collect())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_digest_sections_match_standalone_reports(spark, request, which):
    folder = request.getfixturevalue(which)
    digest = revenue.revenue_digest(spark, folder)
    for name, keys in revenue.DIGEST_KEYS.items():
        alone = revenue.long_form(name, getattr(revenue, name)(spark, folder), keys)
        got = digest.filter(digest.section == name)
        assert _rows(got) == _rows(alone), name


def test_written_digest_reads_back_as_the_reports(spark, sf_small, tmp_path):
    out = str(tmp_path / "digest")
    written = revenue.write_revenue_digest(spark, sf_small, out)
    assert len(written) == len(revenue.DIGEST_KEYS)
    for path in written:
        name = path[len(out) + 1:].split("/")[0]
        back = spark.read.parquet(path)
        alone = getattr(revenue, name)(spark, sf_small)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, alone.collect())), name
