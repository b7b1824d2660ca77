"""Late rows of a table whose ids span the whole 64-bit range."""

from datetime import datetime, timedelta

from linkloom.operators.links import late_link_rows

START = datetime(2026, 9, 1)


def test_late_rows_with_clustered_and_distant_ids(spark):
    ids = [-(2**63), -5, *range(1000, 1400), 2**62, 2**63 - 1]
    rows = [(i, f"http://a.example/{n}", None if n % 50 == 7 else START + timedelta(minutes=n - (90 if n % 13 == 0 else 0))) for n, i in enumerate(ids)]
    want, latest = {}, None
    for i, _, at in rows:
        if at is not None:
            if latest is not None and at < latest:
                want[i] = (latest - at).total_seconds()
            latest = at if latest is None else max(latest, at)
    got = late_link_rows(spark.createDataFrame(rows, "id bigint, url string, crawled_at timestamp")).collect()
    assert {r["id"]: r["lateness_seconds"] for r in got} == want and want
