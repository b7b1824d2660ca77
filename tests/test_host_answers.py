"""Host answers over several runs, with made-up lookups."""

from linkloom.operators.geo import resolve_hosts_with
from linkloom.plans.host_answers import HostAnswers


def hosts_of(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "host string")


def lookups(addresses, asked):
    """A resolver that knows ``addresses`` and fails for other hosts."""

    def resolve(hosts):
        asked.append(sorted(r["host"] for r in hosts.collect()))
        return resolve_hosts_with(hosts, lambda host: (addresses[host], "QQ", "Q"))

    return resolve


def test_failed_lookups_are_tried_again_and_never_replace_an_address(spark, scratch):
    table, asked = HostAnswers(spark, f"{scratch}/answers"), []
    hosts = hosts_of(spark, "a", "b", "b", "c", None)
    table.refresh(hosts, lookups({"a": "192.0.2.1"}, asked), "2026-09-01")
    table.refresh(hosts, lookups({}, asked), "2026-09-01")
    table.refresh(hosts, lookups({"b": "192.0.2.2"}, asked), "2026-09-02")
    table.refresh(hosts, lookups({}, asked), "2026-09-03", since="2026-09-02")
    table.refresh(hosts_of(spark, "a", "b", "c"), lookups({"a": "192.0.2.9"}, asked), "2026-09-04", since="2026-09-02")
    assert asked == [["a", "b", "c"], ["b", "c"], ["a", "c"], ["a", "c"]]
    got = {r["host"]: (r["ip"], r["answered_run"], r["failed_runs"], r["error"] is None) for r in table.current().collect()}
    assert got == {
        "a": ("192.0.2.9", "2026-09-04", 0, True), "b": ("192.0.2.2", "2026-09-02", 0, True), "c": (None, None, 4, False),
    }


def test_overlapping_runs_leave_one_answer_per_host(spark, scratch):
    table, other = HostAnswers(spark, f"{scratch}/answers"), HostAnswers(spark, f"{scratch}/answers")
    hosts, asked = hosts_of(spark, "a"), []

    def overlapped(due):
        other.refresh(hosts, lookups({"a": "192.0.2.7"}, asked), "2026-09-02")
        return lookups({}, asked)(due)

    table.refresh(hosts, overlapped, "2026-09-01")
    assert [(r["host"], r["ip"], r["failed_runs"]) for r in table.current().collect()] == [("a", "192.0.2.7", 0)]


def test_without_runs_there_are_no_answers(spark, scratch):
    assert HostAnswers(spark, f"{scratch}/none").current().count() == 0
