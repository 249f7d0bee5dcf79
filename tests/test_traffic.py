"""Tests for sensors, road sections and the national feed. All files and documents are synthetic."""

import math
import statistics
from collections import defaultdict
from datetime import UTC, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from crashlake.plans.traffic import feed, queries, roads, sql
from crashlake.plans.traffic.sites import build_site_reference
from crashlake.sources import traffic_files
from crashlake.sources.delimited import read_lines
from crashlake.sources.tables import read_table, stream_table
from crashlake.streaming.traffic import LatestMeasurements
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    create_raw_table,
    collect_sorted_rows,
    run_sql,
)


def build_site_line(site_id, operator, x="", y=""):
    return ";".join([site_id, operator, "", "A7", *[""] * 10, x, y, "", "", ""])


class TestDeliveredFiles:
    @pytest.fixture
    def accidents(self, spark):
        rows = [
            {"num_acc": "1"},
            {"num_acc": "2", "hrmn": "9:05"},
            {"num_acc": "3", "millesime": 2019},
        ]
        defaults = {
            "dep": "75",
            "jour": "2",
            "mois": "01",
            "hrmn": "08:59",
            "lat": "48,85",
            "lon": " 2,35",
        }
        return create_raw_table(spark, "caracteristiques", rows, **defaults)

    @pytest.fixture
    def sensor_list(self, spark, tmp_path):
        path = tmp_path / "sensors.csv"
        path.write_text(
            "Identifiant arc;Libelle;geo_point_2d\nnear;x;48.8501, 2.35\nfar;x;48.851, 2.35\n"
        )
        return traffic_files.read_sensors(spark, str(path))

    def test_accident_on_boundary_matches_both_adjacent_sections(self, spark, tmp_path):
        path = tmp_path / "sections.csv"
        header = "route;prD;prF;depPrD;TMJA;ratio_PL\n"
        path.write_text(
            f"{header}A0007;0;12;1;100,5;\nA0007;12;20;1;7;9\nA0007;20;0;1;8;8\n"
        )
        matches = roads.match_sections(
            create_raw_table(
                spark, "caracteristiques", [{"num_acc": "1", "dep": "01"}]
            ),
            create_raw_table(
                spark,
                "lieux",
                [{"voie": "N 7"}, {"voie": "AUTOROUTE A 7"}],
                num_acc="1",
                catr="1",
                pr="12",
            ),
            traffic_files.read_road_sections(spark, {2023: str(path)}),
        )
        assert collect_sorted_rows(matches, "lieux_line_no", "tmja", "ratio_pl") == [
            (1, 7.0, 9.0),
            (1, 100.5, None),
        ]

    def test_coverage_counts_malformed_documents_and_site_lines(self, spark, tmp_path):
        element = '<siteMeasurements><measurementSiteReference id="{}"/><speed>80</speed></siteMeasurements>'
        document = f'<?xml version="1.0" encoding="ISO-8859-1"?><a>{element.format("é")}{element.format("z")}</a>'
        (tmp_path / "whole.xml").write_bytes(document.encode("latin-1"))
        (tmp_path / "cut.xml").write_bytes(document[:-2].encode("latin-1"))
        (tmp_path / "quiet.xml").write_text("<a/>")
        lines = [
            build_site_line("z", "header"),
            build_site_line("é", "West", "1", "2"),
            build_site_line("é", "East"),
            "short;line",
            "",
        ]
        (tmp_path / "sites.csv").write_text("\n".join(lines) + "\n")

        snapshots = traffic_files.read_site_snapshots(spark, str(tmp_path))
        coverage = feed.site_coverage(
            snapshots, read_lines(spark, str(tmp_path / "sites.csv"))
        )
        assert collect_sorted_rows(coverage.by_operator) == [
            ("Inconnu", 1, 1, 0, 0.0, 0.0, 1.0),
            ("West", 1, 1, 1, 1.0, 0.0, 1.0),
        ]
        assert (coverage.unreadable_documents, coverage.unreadable_site_lines) == (1, 2)


def test_parser_uses_first_matching_element_even_if_empty(spark):
    payload = """<p:a xmlns:p="urn:x"><p:siteMeasurements>
        <b><p:measurementSiteReference id="too deep"/><c><p:speed/></c><vehicleFlowRate> 1,5 </vehicleFlowRate></b>
        <p:measurementTimeDefault>2026-06-01T00:30:00+02:00</p:measurementTimeDefault><p:speed>90</p:speed>
        </p:siteMeasurements><siteMeasurements/></p:a>"""
    payloads = [payload, payload[:-3], None, "no"]
    documents = [
        {"snapshot_id": index, "payload": text} for index, text in enumerate(payloads)
    ]
    measurements = feed.measurements(
        create_raw_table(spark, "site_snapshots", documents)
    )
    assert get_physical_plan(measurements).count("EvalPython") == 1
    assert collect_sorted_rows(measurements) == [
        (0, 1, None, datetime(2026, 5, 31, 22, 30), 1.5, None),
        (0, 2, None, None, None, None),
    ]


class TestFeedMemory:
    DOCUMENT = f"<a>{'x' * 500_000}</a>"

    @pytest.fixture(autouse=True)
    def batch_bytes_as_site(self, monkeypatch):
        @F.arrow_udf("long")
        def get_batch_bytes(documents: pa.Array) -> pa.Array:
            return pa.repeat(documents.nbytes, len(documents))

        def fake_measurement_texts(payload):
            batch_bytes = get_batch_bytes(payload)
            empty_fields = (F.lit("").alias(name) for name in ("time", "speed"))
            flow_if_within_limit = F.when(batch_bytes < 4_000_000, "1").alias("flow")
            return F.array(
                F.struct(
                    batch_bytes.cast("string").alias("site"),
                    flow_if_within_limit,
                    *empty_fields,
                )
            )

        monkeypatch.setattr(feed, "_measurement_texts", fake_measurement_texts)

    def test_table_parsing_limits_arrow_batch_size(self, spark, tmp_path):
        snapshots = spark.range(0, 40, 1, 1).select(F.col("id").alias("snapshot_id"))
        snapshots.withColumn("payload", F.lit(self.DOCUMENT)).write.parquet(
            f"{tmp_path}/site_snapshots.parquet"
        )
        batch_sizes = [
            int(row.site_id)
            for row in queries.snapshot_measurements(spark, str(tmp_path)).collect()
        ]
        assert len(batch_sizes) == 40 and max(batch_sizes) < 4_000_000

    def test_coverage_of_xml_directory_limits_arrow_batch_size(self, spark, tmp_path):
        for index in range(40):
            (tmp_path / f"{index}.xml").write_text(self.DOCUMENT)
        snapshots = traffic_files.read_site_snapshots(spark, str(tmp_path)).coalesce(1)
        site_lines = create_raw_table(
            spark, "site_lines", [{"raw_line": build_site_line("z", "header")}]
        )
        assert collect_sorted_rows(
            feed.site_coverage(snapshots, site_lines).by_operator,
            "measurements",
            "flow_share",
        ) == [(40, 1.0)]

    def test_new_and_resumed_streams_limit_arrow_batch_size(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(
            feed, "parse_iso_utc", lambda _: F.expr("timestamp_ntz '2026-06-01'")
        )
        sites = build_site_reference(
            create_raw_table(
                spark, "site_lines", [{"raw_line": build_site_line("z", "header")}]
            )
        )
        for total_snapshots in (40, 80):
            snapshots = spark.range(total_snapshots - 40, total_snapshots, 1, 1).select(
                F.col("id").alias("snapshot_id")
            )
            snapshots = snapshots.withColumn("payload", F.lit(self.DOCUMENT))
            snapshots.write.mode("append").parquet(f"{tmp_path}/site_snapshots.parquet")
            stream = LatestMeasurements(spark, str(tmp_path / "feed"), sites)
            stream.start(
                stream_table(spark, str(tmp_path), "site_snapshots")
            ).awaitTermination()
            batch_sizes, snapshot_ids = zip(
                *collect_sorted_rows(stream.read(), "site_id", "snapshot_id"),
                strict=True,
            )
            assert (
                max(snapshot_ids) == total_snapshots - 1
                and max(map(int, batch_sizes)) < 4_000_000
            )


class TestFeedAgainstAnotherParser:
    @pytest.fixture
    def expected(self, hostile_dir):
        def parse_first_match(element, tag, parse):
            matches = element.getElementsByTagNameNS("*", tag)
            return (
                parse(matches[0].firstChild.data)
                if matches and matches[0].firstChild
                else None
            )

        def parse_utc(text):
            return datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)

        rows = []
        for snapshot_id, payload in run_sql(
            hostile_dir, "SELECT snapshot_id, payload FROM site_snapshots"
        )[1]:
            try:
                elements = minidom.parseString(payload or "").getElementsByTagNameNS(
                    "*", "siteMeasurements"
                )
            except ExpatError:
                continue
            for seq, element in enumerate(elements, start=1):
                site_refs = element.getElementsByTagNameNS(
                    "*", "measurementSiteReference"
                )
                site_id = site_refs[0].getAttribute("id") if site_refs else None
                values = parse_first_match(
                    element, "vehicleFlowRate", float
                ), parse_first_match(element, "speed", float)
                rows.append(
                    (
                        snapshot_id,
                        seq,
                        site_id,
                        parse_first_match(element, "measurementTimeDefault", parse_utc),
                        *values,
                    )
                )
        return rows

    def test_measurements(self, spark, hostile_dir, expected):
        assert_same_rows(
            queries.snapshot_measurements(spark, hostile_dir).collect(), expected
        )

    def test_summary(self, spark, hostile_dir, expected):
        def describe(values):
            return (
                (min(values), statistics.median(values), max(values))
                if values
                else (None,) * 3
            )

        summaries = []
        for snapshot_id in {row[0] for row in expected}:
            rows = [row[4:] for row in expected if row[0] == snapshot_id]
            valid_rows = [
                (flow, speed)
                for flow, speed in rows
                if speed is not None and speed < 200
            ]
            flows = [flow for flow, _ in valid_rows if flow is not None]
            speeds = [speed for _, speed in valid_rows]
            summaries.append(
                (
                    snapshot_id,
                    len(rows),
                    len(rows) - len(valid_rows),
                    *describe(flows),
                    *describe(speeds),
                )
            )
        assert_same_rows(
            queries.snapshot_measure_summary(spark, hostile_dir).collect(), summaries
        )

    def test_coverage(self, spark, hostile_dir, expected):
        site_lookup = {
            site_id: (operator, None not in xy)
            for site_id, operator, _, *xy in run_sql(hostile_dir, sql.SITE_LIST)[1]
        }
        rows_by_operator = defaultdict(list)
        for _, _, site_id, _, flow, speed in expected:
            operator, has_coordinates = site_lookup.get(site_id, (None, False))
            rows_by_operator[operator or "Inconnu"].append(
                (site_id, has_coordinates, flow is not None, speed is not None)
            )
        coverage = []
        for operator, rows in rows_by_operator.items():
            site_ids, *flags = zip(*rows, strict=True)
            shares = (sum(flag) / len(rows) for flag in flags)
            coverage.append(
                (
                    operator,
                    len(rows),
                    len(set(site_ids) - {None}),
                    sum(flags[0]),
                    *shares,
                )
            )
        assert_same_rows(
            queries.snapshot_site_coverage(spark, hostile_dir).collect(), coverage
        )
