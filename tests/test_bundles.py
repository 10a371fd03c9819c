"""File bundles, the audit of the file store and stale exports, on catalogs made up for the tests."""

from __future__ import annotations

import io
import zipfile

from tests.catalog import event, resource, ts, write_catalog
from vellum.operators import bundles, changes, manifests
from vellum.operators.select import records_of_type
from vellum.sources.catalog import Catalog


def media(mid: int, storage: str | None, ext: str | None = "jpg", item: int = 1, original: bool = True, thumbs: bool = False):
    return (mid, item, 1, "file", None, None, None, storage, ext, original, thumbs)


def asset(aid: int, storage: str):
    return (aid, "asset", storage, "png", "image/png", None)


def run(rid: int, exporter: int | None, owner: int | None, status: str, day: int):
    return (rid, exporter, owner, status, ts(day), None, "csv", "{}")


def unpack(archive: bytes) -> dict[str, str]:
    with zipfile.ZipFile(io.BytesIO(archive)) as z:
        assert z.testzip() is None
        return {name: z.read(name).decode() for name in z.namelist()}


def test_files_are_packed_by_size_and_unreadable_ones_named(spark, tmp_path):
    content = {f"original/{i:02}.jpg": f"file {i} é" * (1 + i % 3) for i in range(20)}
    stored = dict(content) | {"original/03.jpg": None, "original/07.jpg": "", "original/09.jpg": "x" * 9000}
    del stored["original/05.jpg"]
    c = Catalog(spark, write_catalog(spark, str(tmp_path), resources=[resource(1)], stored_files=list(stored.items()),
                                     media=[media(100 + i, f"{i:02}") for i in range(20)]))
    manifest = manifests.media_manifest(c, records_of_type(c))
    plan = bundles.plan_bundles(c, manifest, archive_bytes=1000)
    found = {row.number: row for row in bundles.pack_bundles(c, plan, ["number"]).collect()}
    assert sorted(found) == list(range(1, len(found) + 1)) and len(found) > 4  # no gap after the large file
    packed = [item for number in sorted(found) for item in unpack(found[number].archive).items()]
    assert packed == [(path, text) for path, text in stored.items() if text is not None]
    assert sorted(path for row in found.values() for path in row.skipped) == ["original/03.jpg", "original/05.jpg"]
    assert sum(row.bytes for row in found.values()) == sum(len(text.encode()) for _, text in packed)
    again = {row.number: row.archive for row in bundles.pack_bundles(c, plan, ["number"]).collect()}
    assert again == {number: row.archive for number, row in found.items()}


def test_stopped_runs_are_resumed_by_their_saved_plans(spark, tmp_path):
    archives = [(1, 1, "original", 1, "finished", ["original/a", "original/gone"]),
                (2, 1, "original", 3, "partial", ["original/c", "original/b", "original/gone"]),
                (3, 1, "original", 4, "planned", ["original/gone"]),
                (4, 2, "original", 1, "partial", ["original/a"])]
    stored = [("original/a", "A"), ("original/b", "B"), ("original/c", "C"), ("original/new", "in no plan")]
    c = Catalog(spark, write_catalog(spark, str(tmp_path), archives=archives, stored_files=stored,
                                     runs=[run(1, 1, 1, "stopped", 0), run(2, 1, 1, "completed", 1)]))
    first, second, third = sorted(bundles.resume_bundles(c).collect(), key=lambda row: row.number)
    assert (first.number, first.kept, first.files, first.archive) == (1, True, 2, None)
    assert (second.number, second.kept, second.skipped) == (3, False, ["original/gone"])
    assert list(unpack(second.archive).items()) == [("original/c", "C"), ("original/b", "B")]
    assert (third.number, third.files, third.archive) == (4, 0, None)


def test_nothing_to_pack(spark, tmp_path):
    c = Catalog(spark, write_catalog(spark, str(tmp_path)))
    plan = bundles.plan_bundles(c, manifests.media_manifest(c, records_of_type(c)))
    assert bundles.pack_bundles(c, plan, ["number"]).count() == bundles.resume_bundles(c).count() == 0


def test_store_audit_names_each_fault_once(spark, tmp_path):
    rows = [media(5, "a", thumbs=True), media(3, "a"), media(4, ""), media(6, "b", None), media(7, "C", "JPG"), media(8, "d", original=False)]
    stored = [("original/a.jpg", ""), ("large/a.jpg", None), ("medium/a.jpg", "x"), ("original/c.jpg", "x"),
              ("original/d.jpg", None), ("asset/e.png", None)]
    c = Catalog(spark, write_catalog(spark, str(tmp_path), media=rows, assets=[asset(2, "e"), asset(1, "e"), asset(9, "f")],
                                     stored_files=stored))
    assert sorted(map(tuple, manifests.audit_store(c).collect())) == [
        ("asset/e.png", "unreadable", 1), ("asset/f.png", "missing", 9), ("large/a.jpg", "unreadable", 5),
        ("original/C.JPG", "missing", 7), ("original/c.jpg", "orphan", None), ("original/d.jpg", "orphan", None),
        ("square/a.jpg", "missing", 5)]


def test_stale_exports_count_changes_after_the_last_completed_run(spark, tmp_path):
    runs = [run(1, 1, 1, "completed", 20), run(2, 1, 1, "completed", 10), run(3, 1, 1, "error", 30), run(4, 1, 2, "stopped", 5),
            run(5, None, 1, "completed", 1), run(6, 1, None, "completed", 1), run(7, 2, 1, "completed", 40), run(8, 3, 1, "completed", 10)]
    records = [resource(1, created=5), resource(2, created=5, modified=10), resource(3, created=11), resource(4, created=1, modified=12),
               resource(5, "media", created=50)]
    log = [event(1, 90, "delete", 12), event(1, 90, "delete", 12), event(2, 91, "delete", 12), event(3, 91, "import", 13),
           event(4, 92, "delete", 10), event(9, 93, "delete", 50, "media"), event(6, 94, "create", 15), event(5, 94, "delete", 15)]
    c = Catalog(spark, write_catalog(spark, str(tmp_path), runs=runs, resources=records, history=log))
    found = sorted(map(tuple, changes.stale_exports(c).collect()))
    assert found == [(1, 1, 2, ts(10), 2, 1, True), (1, 2, None, None, 4, 2, True), (2, 1, 7, ts(40), 0, 0, False),
                     (3, 1, 8, ts(10), 2, 1, True)]
    empty = Catalog(spark, write_catalog(spark, f"{tmp_path}/none", runs=runs[:1]))
    assert [tuple(row) for row in changes.stale_exports(empty).collect()] == [(1, 1, 1, ts(20), 0, 0, False)]
    assert changes.stale_exports(Catalog(spark, write_catalog(spark, f"{tmp_path}/empty"))).count() == 0
