"""Configuration: from the configuration tables, from a mapping and from YAML."""

from __future__ import annotations

from tabprep.config import DEFAULT_TERMS, PipelineConfig, default_config, flag_name
from tabprep.plans.configured import read_settings
from tabprep.tables import load_config as load_table_config


def test_tables_give_the_default_configuration(spark, tables):
    cfg = load_table_config(spark, tables, "2026-01-01")
    default = default_config("2026-01-01")
    assert cfg.terms == default.terms
    assert cfg.drop_columns == default.drop_columns
    assert cfg.boolean_columns == default.boolean_columns
    assert cfg.numeric_columns == default.numeric_columns
    assert cfg.categorical_columns == default.categorical_columns
    assert (cfg.date_column, cfg.equipment_column) == ("publication_date", "equipment")


def test_flag_names_are_sql_safe():
    assert flag_name("CD/MP3/Bluetooth") == "CD_MP3_Bluetooth"
    assert [t.flag for t in DEFAULT_TERMS if "/" in t.english_name] == ["CD_MP3_Bluetooth"]
    assert "CD_MP3_Bluetooth" in PipelineConfig().boolean_columns


def test_mapping_and_yaml_read_as_utf8(spark, tmp_path):
    text = (
        "preprocessing:\n"
        "  useless_columns: [id, title]\n"
        "  equipment_types: [\"Sièges cuir\", \"ABS\"]\n"
        "  equipment_mapping: {sieges_cuir: Leather_seats, abs: ABS}\n"
        "  column_types:\n"
        "    boolean_columns: [Leather_seats, ABS]\n"
        "    numeric_columns: [price]\n"
        "    categorical_columns: [brand]\n"
    )
    path = tmp_path / "config.yaml"
    path.write_bytes(text.encode("utf-8"))
    cfg = PipelineConfig.from_mapping(read_settings(spark, str(path)))
    assert [(t.keyword, t.slug, t.flag, t.misdecoded_alias) for t in cfg.terms] == [
        ("Sièges cuir", "sieges_cuir", "Leather_seats", "sia_ges_cuir"), ("ABS", "abs", "ABS", None)]
    assert cfg.drop_columns == ("id", "title") and cfg.categorical_columns == ("brand",)


def test_run_date_is_fixed_once():
    cfg = default_config()
    assert cfg.as_of is not None and cfg.with_as_of("2026-01-01").as_of.isoformat() == "2026-01-01"
