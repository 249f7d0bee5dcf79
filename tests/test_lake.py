"""Tests for the medallion layers, from synthetic yearly files to the star schema."""

import logging

import pytest
from pyspark.sql import functions as F

from crashlake.cli import main
from crashlake.plans.lake import (
    accidents,
    bronze,
    features,
    medallion,
    quality,
    queries,
    silver,
    star,
)
from crashlake.plans.lake.dimensions import DATE, DIMENSIONS, PLACE
from crashlake.plans.lake.layout import MissingYearError, read_raw_tables
from crashlake.sources import files
from crashlake.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    create_raw_table,
    collect_sorted_rows,
    list_parquet_files,
)
from tests.yearly_files import FILE_TEMPLATES, write_yearly_files


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.fixture
def lake(tmp_path):
    return str(tmp_path / "lake")


class TestBronze:

    def test_finds_first_existing_filename_variant(self, spark, source):
        candidates = (
            "caracteristiques-2021.csv, carcteristiques-2021.csv, caract-2021.csv"
        )
        with pytest.raises(bronze.MissingSourceError, match=candidates):
            bronze.find_source_file(spark, str(source), "caracteristiques", 2021)
        for name in ("caract-2021.csv", "carcteristiques-2021.csv"):
            (source / name).touch()
            assert (
                bronze.find_source_file(spark, str(source), "caracteristiques", 2021)
                == name
            )

    def test_missing_id_column_fails_before_any_write(self, spark, source, lake):
        write_yearly_files(source, 2023, lieux=("Num_Acc", "Id"))
        with pytest.raises(ValueError, match="lieux-2023.csv has neither"):
            bronze.ingest(spark, str(source), lake, [2023])
        assert not files.exists(spark, lake)


class TestSilver:
    def test_row_counts_reconcile_and_rerun_overwrites_only_target_year(
        self, spark, source, lake, caplog
    ):
        for year in (2022, 2023):
            write_yearly_files(source, year)
        bronze.ingest(spark, str(source), lake, [2022, 2023])
        with caplog.at_level(logging.WARNING):
            row_counts_df = silver.bronze_to_silver(spark, lake, [2022, 2023])
        assert "caracteristiques 2023: dropped 1 blank" in caplog.text
        assert collect_sorted_rows(
            row_counts_df.filter("millesime = 2023").drop("millesime")
        ) == [
            ("caracteristiques", 4, 1, 0, 3),
            ("lieux", 2, 0, 1, 1),
            ("usagers", 4, 0, 0, 4),
            ("vehicules", 2, 0, 0, 2),
        ]

        write_yearly_files(source, 2023, vehicules=("01;002;", ";002;"))
        bronze.ingest(spark, str(source), lake, [2023])
        silver.bronze_to_silver(spark, lake, [2023])
        tables = silver.read_silver(spark, lake, [2022, 2023])
        assert (
            collect_sorted_rows(tables["lieux"], "catr", "nbv", "lartpc", "vma")
            == [(4, -1, 1.5, None)] * 2
        )
        assert collect_sorted_rows(tables["vehicules"], "millesime", "id_vehicule") == [
            (2022, "001"),
            (2022, "002"),
            (2023, "001"),
        ]
        for table, pii_columns in silver.PII_COLUMNS.items():
            assert not {*pii_columns, "long", "age"} & set(
                spark.read.parquet(f"{lake}/silver/{table}").columns
            )

    def test_empty_input_is_allowed_but_cannot_overwrite_existing_data(
        self, spark, source, lake
    ):
        def ingest_and_clean(**edits):
            write_yearly_files(source, 2023, **edits)
            bronze.ingest(spark, str(source), lake, [2023])
            silver.bronze_to_silver(spark, lake, [2023])
            return [
                df.count() for df in silver.read_silver(spark, lake, [2023]).values()
            ]

        blank_ids = ("\n01;", "\n;")
        header_only = (FILE_TEMPLATES["vehicules"].partition("\n")[2], "")
        assert ingest_and_clean(lieux=blank_ids, vehicules=header_only) == [3, 0, 0, 4]
        assert ingest_and_clean() == [3, 1, 2, 4]
        for edits in ({"lieux": blank_ids}, {"vehicules": header_only}):
            with pytest.raises(ValueError, match="is empty"):
                ingest_and_clean(**edits)

    def test_error_reports_missing_bronze_year(self, spark, lake):
        with pytest.raises(MissingYearError, match="2019"):
            silver.bronze_to_silver(spark, lake, [2019])

    def test_fails_when_pii_column_is_renamed_in_one_year(self, spark, source, lake):
        write_yearly_files(source, 2022)
        write_yearly_files(source, 2023, caracteristiques=(";lat;", ";latitude;"))
        bronze.ingest(spark, str(source), lake, [2022, 2023])
        with pytest.raises(ValueError, match="identifying columns lat"):
            silver.bronze_to_silver(spark, lake, [2022, 2023])

    def test_age_band_bounds_are_inclusive(self, spark):
        bands = {
            -1: "Inconnu",
            0: "0-17",
            17: "0-17",
            18: "18-24",
            25: "25-34",
            49: "35-49",
            64: "50-64",
            110: "65+",
        }
        bands[111] = "Inconnu"
        rows = [{"an_nais": str(2023 - age)} for age in bands] + [
            {},
            {"an_nais": "-2147483648"},
        ]
        cleaned_df = silver.clean_table(
            "usagers", create_raw_table(spark, "usagers", rows, num_acc="1")
        )
        actual = [
            band
            for _, band in collect_sorted_rows(cleaned_df, "line_no", "tranche_age")
        ]
        assert actual == [*bands.values(), "Inconnu", "Inconnu"]


class TestQuality:
    def test_quality_error_lists_all_failed_rules(self, spark, source, lake):
        write_yearly_files(source, 2020)
        write_yearly_files(
            source,
            2022,
            caracteristiques=("75101;2", "75101;99"),
            usagers=(";1;4\n", ";1;\n"),
        )
        write_yearly_files(source, 2023, caracteristiques=("\n02;", "\n01;"))
        for command in (["ingest", "--source", str(source)], ["clean"]):
            assert (
                main([*command, "--lake", lake, "--years", "2020", "2022", "2023"]) == 0
            )

        quality.enforce_quality_rules(spark, lake, [2020])
        with pytest.raises(quality.QualityError) as exc_info:
            quality.enforce_quality_rules(spark, lake, [2020, 2022, 2023])
        failures = [
            line.partition(" must")[0] for line in str(exc_info.value).splitlines()
        ]
        assert failures == [
            "caracteristiques 2022: agg",
            "usagers 2022: id_usager",
            "caracteristiques 2023: num_acc",
        ]

    def test_rejects_unknown_table(self):
        with pytest.raises(ValueError, match="unknown table"):
            quality.get_rules("meteo")


class TestAccidents:
    def test_label_is_null_without_parseable_injury_severity(self, spark):
        persons = [
            ("a", "1", "1"),
            ("a", "3", "3"),
            ("b", " -1", None),
            ("c", None, "1"),
            ("c", "x", "1"),
        ]
        raw_df = create_raw_table(
            spark,
            "usagers",
            ({"num_acc": a, "grav": g, "catu": c} for a, g, c in persons),
        )
        result_df = accidents.aggregate_persons_per_accident(
            silver.clean_table("usagers", raw_df)
        ).drop("millesime")
        assert collect_sorted_rows(result_df) == [
            ("a", 2, True, True),
            ("b", 1, False, False),
            ("c", 2, None, False),
        ]

    def test_joins_add_no_shuffle_and_pii_columns_are_pruned(
        self, spark, configure, small_dir
    ):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.maxMetadataStringLength": 1000,
            }
        )
        plan = get_physical_plan(queries.accident_frame(spark, small_dir))
        # One shuffle per table, plus one for the distinct vehicle count.
        assert plan.count("Exchange") == 5
        assert not any(
            f"{column}:" in plan
            for column in ("adr", "lat", "an_nais", "secu1", "manv")
        )

    def test_candidate_facts_scan_persons_table_once(self, spark, configure, small_dir):
        configure({"spark.sql.maxMetadataStringLength": 1000})
        plan = get_physical_plan(
            accidents.build_candidate_facts(
                silver.clean_tables(read_raw_tables(spark, small_dir))
            )
        )
        assert [plan.count(f"{table}.parquet") for table in FILE_TEMPLATES] == [
            2,
            1,
            1,
            1,
        ]

    def test_get_feature_set_accepts_only_known_names(self):
        assert [
            len(features.feature_set(name).columns) for name in ("baseline", "enriched")
        ] == [19, 23]
        with pytest.raises(ValueError, match="unknown feature set"):
            features.feature_set("everything")


class TestStar:
    @pytest.fixture
    def frame(self, spark, small_dir):
        return materialize(queries.accident_frame(spark, small_dir), "accidents")

    @pytest.fixture
    def gold(self, spark, lake, frame):
        gold = star.Star(spark, lake)
        gold.replace_years(frame)
        return gold

    def test_load_and_flatten_round_trip(self, gold, frame):
        assert_same_rows(
            gold.flatten().select(*frame.columns).collect(), frame.collect()
        )
        for dimension, table in gold.dimensions.items():
            table.require_unique()
            assert table.read().agg(F.min(dimension.key)).first()[0] > 0

    def test_reload_is_idempotent_and_preserves_keys_and_other_years(
        self, gold, frame, tmp_path
    ):
        places = collect_sorted_rows(gold.dimensions[PLACE].read())
        other_facts = collect_sorted_rows(gold.facts().filter("millesime <> 2023"))
        corrected_df = frame.filter("millesime = 2023 AND mois < 7").withColumn(
            "vitesse_max", F.lit(5)
        )
        gold.replace_years(corrected_df)

        assert_same_rows(
            gold.flatten([2023]).select(*frame.columns).collect(),
            corrected_df.collect(),
        )
        assert (
            collect_sorted_rows(gold.facts().filter("millesime <> 2023")) == other_facts
        )
        assert (
            collect_sorted_rows(gold.dimensions[PLACE].read())[: len(places)] == places
        )
        files_before = list_parquet_files(tmp_path)
        gold.replace_years(corrected_df)
        assert list_parquet_files(tmp_path) == files_before

        gold.replace_years(corrected_df.limit(0), [2023])
        assert 2023 not in gold.years()

    def test_failed_reload_preserves_existing_year(self, gold, frame, monkeypatch):
        corrected_df = frame.filter("millesime = 2023").withColumn("heure", F.lit(77))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(files, "publish_text", lambda *_: 1 / 0)
            gold.replace_years(corrected_df)
        assert_same_rows(
            gold.flatten().select(*frame.columns).collect(), frame.collect()
        )
        gold.replace_years(corrected_df)
        gold.dimensions[DATE].require_unique()
        assert collect_sorted_rows(gold.flatten([2023]).groupBy("heure").count()) == [
            (77, corrected_df.count())
        ]

    def test_detects_duplicate_dimension_row(self, gold):
        table = gold.dimensions[DIMENSIONS[-1]]
        table.read().limit(1).write.mode("append").parquet(table.path)
        with pytest.raises(ValueError, match="combinations"):
            table.require_unique()

    def test_place_upsert_assigns_higher_surrogate_keys_to_later_years(
        self, spark, small_dir
    ):
        places = collect_sorted_rows(
            queries.place_dimension_upsert(spark, small_dir),
            "lieu_key",
            "first_millesime",
        )
        keys, years = zip(*places, strict=True)
        assert len(set(keys)) == len(keys) and list(years) == sorted(years)


class TestYearlyRun:
    def test_years_fail_independently_and_rerun_is_idempotent(
        self, spark, source, lake
    ):
        write_yearly_files(source, 2019)
        write_yearly_files(source, 2020, vehicules=None)
        write_yearly_files(source, 2021, lieux=("01;4;", "01;8;"))
        write_yearly_files(source, 2022, caracteristiques=("08:30", "8:30"))
        write_yearly_files(source, 2023, usagers=("Num_Acc", "Id"))
        for _ in range(2):
            outcomes_df = medallion.run_pipeline(
                spark, str(source), lake, range(2019, 2024), retry_delay_seconds=0
            )
            assert collect_sorted_rows(outcomes_df.drop("cause")) == [
                (2019, "loaded", 12, 10, 2, 1),
                (2020, "missing_file", 0, 0, 0, 0),
                (2021, "quality_failed", 12, 10, 0, 0),
                (2022, "gold_failed", 12, 10, 0, 0),
                (2023, "bronze_failed", 0, 0, 0, 0),
            ]
        causes = dict(collect_sorted_rows(outcomes_df, "millesime", "cause"))
        assert (
            "vehicules-2020.csv" in causes[2020]
            and "catr" in causes[2021]
            and "1 accidents" in causes[2022]
        )
        assert silver.read_silver(spark, lake, [2021])["lieux"].count() == 1

        columns = "millesime accident_id heure departement vitesse_max type_collision nb_vehicules is_grave".split()
        assert collect_sorted_rows(star.Star(spark, lake).flatten(), *columns) == [
            (2019, "01", 8, "75", -1, "Autre collision", 2, True),
            (2019, "02", 23, "2A", -1, "Non renseigné", 0, False),
        ]

    def test_header_only_file_is_reported_missing_and_nothing_is_written(
        self, spark, source, lake
    ):
        write_yearly_files(
            source, 2023, vehicules=(FILE_TEMPLATES["vehicules"].partition("\n")[2], "")
        )
        *outcome, cause = medallion.run_pipeline(
            spark, str(source), lake, [2023]
        ).first()
        assert (
            outcome == [2023, "missing_file", 0, 0, 0, 0]
            and "vehicules-2023.csv" in cause
        )
        assert not files.exists(spark, lake)

    @pytest.mark.parametrize(
        ("failures", "status"), [(2, "loaded"), (3, "gold_failed")]
    )
    def test_failed_step_is_retried_twice(
        self, spark, source, lake, monkeypatch, failures, status
    ):
        write_yearly_files(source, 2023)
        errors = [OSError("storage is away")] * failures
        original_load = star.load

        def flaky_load(*args):
            if errors:
                raise errors.pop()
            return original_load(*args)

        monkeypatch.setattr(star, "load", flaky_load)
        assert (
            medallion.run_pipeline(
                spark, str(source), lake, [2023], retry_delay_seconds=0
            )
            .first()
            .status
            == status
        )
