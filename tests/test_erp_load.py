import gzip
import hashlib
import random
import uuid
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse import Settings, session
from tallyhouse.ingest import jobs
from tallyhouse.supply import jobs as supply_jobs
from tests.support import at, make_dump, rows, values

NIGHTS = ["2026-07-01", "2026-07-02", "2026-07-03", "2026-07-04"]
FIRST, SECOND, THIRD, FOURTH = map(at, NIGHTS)


def table(name: str, ddl: str, *lines: str) -> list[str]:
    columns = ", ".join(column.split()[0] for column in ddl.split(", "))
    return [
        f"CREATE TABLE public.{name} ({ddl});",
        f"COPY public.{name} ({columns}) FROM stdin;",
        *lines,
        "\\.",
    ]


# The password is a dummy test value.
NIGHTLY_DUMPS = [
    make_dump(
        NIGHTS[0],
        *table(
            "part",
            "id bigint, fax text, price numeric(8,2)",
            "1\tf\t1.50",
            "2\tf\t2",
            "3\tf\t3",
            "\\N\tf\t0",
        ),
        *table("tag", "label text, note text", "a\t\\N", "a\t\\N", "a\t"),
        *table(
            "res_users",
            "id bigint, password text",
            "1\tmade-up-secret",
            "2\tmade-up-secret\textra",
        ),
        *table("mail_message", "id bigint, body text", "1\tmade-up-secret"),
    ),
    make_dump(
        NIGHTS[1],
        *table(
            "part",
            "id bigint, price numeric(8,2), ok boolean",
            "1\t7\tt",
            "1\t\\N\tt",
            "3\t3\tf",
        ),
        *table("tag", "label text, note text", "a\t"),
    ),
    make_dump(
        NIGHTS[2],
        *table("part", "id bigint, price text, extra text", "9\tblocked\tx"),
        *table("tag", "label text, note text"),
    ),
    make_dump(
        NIGHTS[3],
        *table("part", "id bigint, ok boolean", "1\tt", "2\tf"),
        *table("tag", "label text, note text", "a\t"),
    ),
]
EXPECTED_MIRROR_ROWS = [
    ("part", "1", "fax=f|id=1|ok=t", FOURTH, None),
    ("part", "2", "fax=f|id=2|ok=f|price=2", FOURTH, None),
    ("part", "3", "fax=f|id=3|ok=f|price=3", FOURTH, FOURTH),
    ("res_users", "1", "id=1", FIRST, None),
]


def test_copy_escapes_are_decoded_in_one_pass(site):
    encoded = [
        r"a\tb\nc\rd",
        r"\\N",
        r"\\n",
        r"\\\n",
        r"x\N",
        r"\q",
        "end\\",
        "",
        " a ",
        r"\N",
    ]
    site.land(make_dump(NIGHTS[0], 'COPY "public"."t" ("v") FROM stdin;', *encoded))
    decoded = ["a\tb\nc\rd", r"\N", r"\n", "\\\n", r"x\N", r"\q", "end\\", "", " a "]
    actual = [
        fields for _, fields in rows(site.run(jobs.erp_dump_rows), "line_no fields")
    ]
    assert actual == [*(f"v={value}" for value in decoded), ""]


def test_fields_are_sorted_by_name_and_may_all_be_dropped(site):
    unsorted_table = table(
        "t", "a1 text, a_b text, id text, a text", "1\t2\tx\\ty\t3\\"
    )
    site.land(
        make_dump(
            NIGHTS[0],
            *unsorted_table,
            *table("res_users", "password text", "made-up-secret"),
        )
    )
    assert values(site.run(jobs.erp_dump_rows), "fields") == [
        "",
        "a=3\\|a1=1|a_b=2|id=x\ty",
    ]
    assert values(site.run(jobs.erp_snapshot_load), "row_id") == ["x\ty"]
    assert rows(site.store.read("erp_table_t"), "id a") == [("x\ty", "3\\")]


def test_parses_multiline_create_table(site):
    script = """CREATE TABLE public.part (
    id integer NOT NULL,
    "order" numeric(8,2),
    note character varying DEFAULT 'a, b'::character varying,
    CONSTRAINT positive CHECK ((id > 0)),
    CONSTRAINT small CHECK ((id < 9))
);

CREATE SEQUENCE public.part_id_seq
    AS integer
    NO MINVALUE
    NO MAXVALUE;

COPY public.part (id, "order", note) FROM stdin;
1\t2.5\tx
\\."""
    site.land(make_dump(NIGHTS[0], *script.splitlines())).run(jobs.erp_snapshot_load)
    typed_df = site.store.read("erp_table_part").drop("_synced_at", "_deleted_at")
    assert typed_df.dtypes == [
        ("id", "int"),
        ("order", "decimal(8,2)"),
        ("note", "string"),
    ]
    assert rows(typed_df) == [(1, Decimal("2.5"), "x")]


def test_table_without_ddl_is_published_with_string_columns(site):
    site.land(make_dump(NIGHTS[0], "COPY t (id, n) FROM stdin;", "1\t2")).run(
        jobs.erp_snapshot_load
    )
    assert rows(site.store.read("erp_table_t"), "id n") == [("1", "2")]


def test_skipped_tables_are_counted_and_ranked(site):
    site.land(
        make_dump(
            NIGHTS[0],
            *table("mail_message", "id text", "1"),
            *table("ir_attachment", "id text"),
        ),
        make_dump(NIGHTS[0], *table("t", "id text"), file_no=3),
        make_dump(
            NIGHTS[0],
            "COPY mail_message (id) FROM stdin;",
            "1",
            "malformed\tline",
            file_no=2,
        ),
    )
    assert rows(
        site.run(jobs.erp_dump_split), "table_name block_count row_count skip_rank"
    ) == [
        ("ir_attachment", 1, 0, 2),
        ("mail_message", 2, 3, 1),
        ("t", 1, 0, None),
    ]


def test_column_type_change_blocks_table_for_that_dump_only(site):
    drift_df = site.land(*NIGHTLY_DUMPS).run(jobs.erp_schema_drift)
    assert rows(drift_df, "dumped_at column_name change_type is_blocked") == [
        (SECOND, "fax", "missing", False),
        (SECOND, "ok", "added", False),
        (THIRD, "extra", "added", True),
        (THIRD, "fax", "missing", True),
        (THIRD, "ok", "missing", True),
        (THIRD, "price", "changed", True),
        (FOURTH, "fax", "missing", False),
        (FOURTH, "price", "missing", False),
    ]


def test_deduplication_keeps_last_row_regardless_of_column_order(site):
    site.land(make_dump(NIGHTS[0], "COPY t (name, id) FROM stdin;", "old\t1"))
    site.land(
        make_dump(NIGHTS[0], "COPY t (id, name) FROM stdin;", "1\tnew", file_no=2)
    )
    assert values(site.run(jobs.erp_snapshot_load), "fields") == ["id=1|name=new"]


def test_load_writes_no_secrets_to_disk(site, tmp_path, monkeypatch):
    partition_dir = tmp_path / "dumps" / "dumped_at=2026-07-01" / "file_no=1"
    partition_dir.mkdir(parents=True)
    # The token is a dummy test value.
    lines = [line["line_text"] for _, line in NIGHTLY_DUMPS[0]] + table(
        "app", "id text, api_token text", "1\tmade-up-secret"
    )
    (partition_dir / "dump.sql").write_text("\n".join(lines))
    monkeypatch.setattr(
        session, "scratch_dir", lambda _: str(tmp_path / "scratch" / uuid.uuid4().hex)
    )
    site.run(
        jobs.erp_snapshot_load,
        dump_dir=str(tmp_path / "dumps"),
        settings=Settings(dropped_erp_pattern="token$"),
    )
    parquet_files = [
        *tmp_path.glob("scratch/**/*.parquet"),
        *tmp_path.glob("store/**/*.parquet"),
    ]
    content = str([pq.ParquetFile(file).read().to_pylist() for file in parquet_files])
    assert "res_users" in content and "made-up-secret" not in content


def test_reports_reflect_latest_loaded_dump(site):
    columns = "id bigint, model text, quantity double precision, is_done boolean"
    site.land(
        make_dump(
            NIGHTS[0], *table("erp_stock", columns, "1\tmove\t5\tt", "2\tmove\t7\tt")
        )
    )
    site.run(jobs.erp_snapshot_load)
    assert values(site.run(supply_jobs.stock_ledger), "signed_qty") == [-7, -5, 5, 7]
    site.land(make_dump(NIGHTS[1], *table("erp_stock", columns, "1\tmove\t6\tt"))).run(
        jobs.erp_snapshot_load
    )
    assert values(site.run(supply_jobs.stock_ledger), "signed_qty") == [-6, 6]


def test_keyless_rows_are_merged_by_content_hash(site):
    def with_hash(fields: str) -> tuple[str, str]:
        return fields, hashlib.sha256(fields.encode()).hexdigest()

    site.land(*NIGHTLY_DUMPS)
    for _ in range(2):
        assert rows(
            site.run(jobs.erp_keyless_merge), "fields row_hash synced_at deleted_at"
        ) == [
            (*with_hash("label=a"), SECOND, SECOND),
            (*with_hash("label=a|note="), FOURTH, None),
        ]


def test_loads_compressed_dumps_and_rejects_stale_dumps(site, tmp_path):
    for dump_date, lines in zip(NIGHTS, NIGHTLY_DUMPS, strict=True):
        partition_dir = tmp_path / "dumps" / f"dumped_at={dump_date}" / "file_no=1"
        partition_dir.mkdir(parents=True)
        text = "".join(f"{line['line_text']}\n" for _, line in lines)
        (partition_dir / "dump.sql.gz").write_bytes(gzip.compress(text.encode()))
    options = {"dump_dir": str(tmp_path / "dumps"), "require_recent": True}
    for _ in range(2):
        assert (
            rows(
                site.run(
                    jobs.erp_snapshot_load,
                    settings=Settings(at("2026-07-05T12:00")),
                    **options,
                )
            )
            == EXPECTED_MIRROR_ROWS
        )
    with pytest.raises(ValueError, match="last 36 hours"):
        site.run(
            jobs.erp_snapshot_load, settings=Settings(at("2026-07-05T12:01")), **options
        )
