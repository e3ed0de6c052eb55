"""Tests for reading source files from disk. All contents, including the malformed lines, are synthetic."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from celeiro.errors import SPARK_ERRORS, MissingColumnsError, MissingFeedError
from celeiro.filesystem import StoragePath
from celeiro.sources import csv_feeds, feeds
from celeiro.sources.categories import (
    CONFIGURED_IDS,
    resolve_crop_category_ids,
    read_categories,
)
from celeiro.sources.crop_files import split_risk_by_crop
from celeiro.sources.delimited import read_delimited
from celeiro.sources.feeds import Landing
from celeiro.sources.provenance import FROM_PATH, POSITION
from tests.support import write_landing_table, collect_sorted_rows


@pytest.fixture
def put(tmp_path):
    def write_file(name: str, content: str, encoding: str = "utf-8") -> None:
        path = tmp_path / name
        data = content.encode(encoding)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)

    return write_file


@pytest.fixture
def folder(spark, tmp_path) -> StoragePath:
    return StoragePath(spark, str(tmp_path))


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path))


@pytest.mark.parametrize("multiline", [False, True])
def test_skips_rows_with_extra_fields_and_pads_short_rows_regardless_of_projection(
    put, folder, multiline
):
    lines = [
        "a;b;c",
        "1;x;y",
        "2;x",
        '3;"x;""y"";z;"',
        "4;x;y;z",
        "5;x;y;",
        "6;;;;z",
        "7;;;",
        "8;;",
        '9;5" pipe',
    ]
    quoted_value = "x\ny" if multiline else "x y"
    put("export.csv", "\n".join([*lines, f'0;"{quoted_value}"']))
    df = read_delimited(folder, csv_feeds.SEMICOLON_UTF8)
    assert collect_sorted_rows(df) == [
        ("0", quoted_value, None),
        ("1", "x", "y"),
        ("2", "x", None),
        ("3", 'x;"y";z;', None),
        ("8", None, None),
        ("9", '5" pipe', None),
    ]
    assert df.count() == len(df.select("b").collect()) == 6


def test_strict_dialect_raises_on_extra_fields(put, folder):
    put("export.csv", "a,b\n1,2,3\n")
    with pytest.raises(SPARK_ERRORS, match="expected 2 fields"):
        read_delimited(folder, csv_feeds.COMMA_UTF8).collect()


def test_normalizes_headers_and_handles_special_characters_in_file_names(put, folder):
    put("são [1] + 50%.csv", '﻿Código-IBGE," Nome, curto",,Codigo IBGE\r\n1,2,3,4\r\n')
    df = read_delimited(
        folder,
        csv_feeds.COMMA_UTF8,
        defaults={"file": FROM_PATH},
        path_pattern="([^/]+)$",
    )
    assert df.columns == ["codigo_ibge", "nome_curto", "campo_3", "campo_4", "file"]
    assert collect_sorted_rows(df) == [("1", "2", "3", "4", "são [1] + 50%.csv")]


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_landing_position_preserves_file_and_line_order_across_splits(
    put, folder, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    put("a.csv", "n\n" + "\n".join(map(str, range(50))))
    put("b.csv", "n,other\n" + "\n".join(map(str, range(50, 900))))
    put("c.csv.gz", "n\n" + "\n".join(map(str, range(900, 1000))))
    df = read_delimited(folder, csv_feeds.COMMA_UTF8, defaults={"linha": POSITION})
    values_by_position = {int(row.linha): int(row.n) for row in df.collect()}
    assert [n for _, n in sorted(values_by_position.items())] == list(range(1000))


def test_zoning_layouts_are_inferred_from_headers(put, landing):
    put(
        "zarc_riscos/zarc_soja.csv",
        "Nome_cultura;geocodigo;Cod_Solo;Dec1\nSoja 1ª; 5100001;1;20%\n",
    )
    put(
        "zarc_riscos/zarc_milho.csv.gz",
        "dec1;SOLO;Código-IBGE;cultura_raw\n30;2;5100002;\n",
    )
    put("zarc_riscos/zarc_cana-de-acucar.csv", "CD MUN;dec2\n5100003;40\n")
    assert collect_sorted_rows(
        landing.read(feeds.ZONING),
        "geocodigo",
        "nome_cultura",
        "cod_solo",
        "dec1",
        "dec2",
    ) == [
        (" 5100001", "Soja 1ª", "1", "20%", None),
        ("5100002", None, "2", "30", None),
        ("5100003", "cana-de-acucar", None, None, "40"),
    ]


def test_zoning_file_without_municipality_column_raises(put, landing):
    put("zarc_riscos/zarc_soja.csv", "geocodigo;dec1\n1;20\n")
    put("zarc_riscos/zarc_milho.csv", "municipio;dec1\nSorriso;20\n")
    with pytest.raises(MissingColumnsError, match="zarc_milho.csv"):
        landing.read(feeds.ZONING)


def test_latin1_price_files_derive_feed_and_timestamp_from_file_metadata(
    put, landing, tmp_path
):
    content = "produto;uf;ano;valor_produto_kg\n  ALGODÃO ;MT;2024;1,50\n"
    for name in ("PrecosMensalUF.txt", "precos_mun_semanal.csv"):
        put(f"conab_precos/{name}", content, "latin-1")
        os.utime(
            tmp_path / "conab_precos" / name,
            (0, dt.datetime(2024, 5, 1, 1, tzinfo=dt.UTC).timestamp()),
        )
    assert collect_sorted_rows(
        landing.read(feeds.PRICES), "feed", "produto", "recebido_em"
    ) == [
        (feed, "ALGODÃO ", dt.datetime(2024, 5, 1, 1))
        for feed in ("precos_mun_semanal", "precos_uf_mensal")
    ]


def test_registry_maps_headers_reads_dashes_as_null_and_falls_back_to_species_group(
    put, landing
):
    put(
        "rnc_cultivares/1.csv",
        'CULTIVAR,NOME COMUM,Nº REGISTRO,MANTENEDOR (REQUERENTE) (NOME)\n"""A"", d\\\'O", Soja,007,--\n',
    )
    put("rnc_cultivares/2.csv", "CULTIVAR,GRUPO DA ESPÉCIE\nB,MILHO\n")
    assert collect_sorted_rows(
        landing.read(feeds.CULTIVARS),
        "cultivar",
        "nome_comum",
        "nr_registro",
        "mantenedor",
    ) == [
        ('"A", d\\\'O', "Soja", "007", None),
        ("B", "MILHO", None, None),
    ]


def test_registry_file_without_species_column_raises(put, landing):
    put("rnc_cultivares/1.csv", "CULTIVAR\nB\n")
    with pytest.raises(MissingColumnsError, match="nome_comum"):
        landing.read(feeds.CULTIVARS)


def test_latest_fertiliser_download_is_ordered_first(put, landing):
    for download_date in ("2024-03-04", "2024-09-02"):
        header = "UNIDADE_DA_FEDERACAO;MUNICIPIO;NUMERO_REGISTRO_ESTABELECIMENTO"
        put(
            f"sipeagro_estabelecimentos/sites_{download_date}.csv",
            f"{header}\nMT;Sorriso ;MT-1\n",
            "latin-1",
        )
    first_row = landing.read(feeds.FERTILISER_SITES).orderBy("linha").first()
    assert (first_row.baixado_em, first_row.municipio) == (
        dt.date(2024, 9, 2),
        "Sorriso ",
    )


def test_seed_layouts_are_unioned_and_unknown_columns_preserved(put, landing):
    put(
        "sigef_campos/coded.csv",
        "NR_AREA;DS_ESPECIE;DT_PLANTIO\n100,5;SOJA;01/10/2023\n",
    )
    put("sigef_campos/plain.csv", " Especie;Area ;Obs\nMilho;3;tardio\n")
    assert collect_sorted_rows(
        landing.read(feeds.SEED_FIELDS), "especie", "area", "data_do_plantio", "obs"
    ) == [
        ("Milho", "3", None, "tardio"),
        ("SOJA", "100,5", "01/10/2023", None),
    ]


@pytest.mark.parametrize("name", ["reserva_semente", "uso_proprio"])
def test_seed_reserves_resolve_feed_and_header_aliases(put, landing, name):
    put(f"{name}/export.csv", "ESPECIE;AREATOTAL;DATAPLANTIA\nMILHO;50,0;01/10/2023\n")
    assert collect_sorted_rows(landing.read(feeds.SEED_RESERVES), "dataplantio") == [
        ("01/10/2023",)
    ]


def test_reads_municipality_directory_from_json_array(put, landing):
    entries = [
        {
            "id": 5100002,
            "nome": "B",
            "microrregiao": {"id": 7, "mesorregiao": {"UF": {"sigla": "MT"}}},
        },
        {
            "id": 5100001,
            "nome": "A",
            "regiao-imediata": {"regiao-intermediaria": {"UF": {"sigla": "GO"}}},
        },
    ]
    put("ibge_municipios/all.json", json.dumps(entries, indent=2))
    state = F.coalesce(
        "microrregiao.mesorregiao.uf.sigla",
        "regiao_imediata.regiao_intermediaria.uf.sigla",
    )
    df = landing.read(feeds.DIRECTORY).orderBy("linha").select("id", state)
    assert list(map(tuple, df.collect())) == [("5100002", "MT"), ("5100001", "GO")]


def test_harvest_json_drops_header_row_and_derives_crop_from_path(put, landing):
    header_row = {
        "D1C": "Município (Código)",
        "D1N": "Município",
        "D2N": "Variável",
        "D3N": "Ano",
        "V": "Valor",
    }
    put(
        "pam_valores/feijão/2023.json",
        json.dumps([header_row, {"D1C": "5100001", "V": "-"}, {"V": "3"}]),
    )
    put("pam_valores/cultura=soja/2023.json", json.dumps([header_row]))
    assert collect_sorted_rows(
        landing.read(feeds.HARVESTS), "cultura_raw", "d1c", "v"
    ) == [
        ("feijão", "5100001", "-"),
        ("feijão", None, "3"),
    ]


def test_reads_harvest_values_from_csv(put, landing):
    put(
        "pam_valores/2023.csv",
        "D1C,D1N,D2N,D3N,V,cultura_raw\n5100001,Sorriso - MT,Área colhida,2023,...,soja\n",
    )
    assert collect_sorted_rows(
        landing.read(feeds.HARVESTS), "cultura_raw", "d2n", "v"
    ) == [("soja", "Área colhida", "...")]


def test_malformed_weather_responses_do_not_fail_read(put, landing):
    response = json.dumps(
        {"daily": {"time": ["2024-01-01", None], "precipitation_sum": [None, 2]}}
    )
    put(
        "clima_respostas/weather_5100001.json",
        "\n".join([response[:30], response, '{"error": true}']),
    )
    responses = landing.read(feeds.WEATHER).select(
        "codigo_ibge", "daily.precipitation_sum"
    )
    assert collect_sorted_rows(responses) == [
        ("5100001", [None, 2.0]),
        ("5100001", None),
    ]


def test_landing_table_needs_only_required_columns(frame, landing, tmp_path):
    frame([("Soja", "1")], "ESPECIE string, area string").write.parquet(
        str(tmp_path / "sigef_campos.parquet")
    )
    frame([("Soja",)], "especie string").write.parquet(
        str(tmp_path / "sigef_reservas.parquet")
    )
    assert collect_sorted_rows(landing.read(feeds.SEED_FIELDS), "especie", "safra") == [
        ("Soja", None)
    ]
    with pytest.raises(MissingColumnsError, match="areatotal"):
        landing.read(feeds.SEED_RESERVES)


def test_empty_directory_returns_no_rows_and_missing_directory_raises(
    landing, tmp_path
):
    (tmp_path / "ndvi_safras").mkdir()
    assert landing.read(feeds.VEGETATION).isEmpty()
    with pytest.raises(MissingFeedError):
        landing.read(feeds.PRICES)


def test_category_ids_are_resolved_from_crop_classification(put, folder):
    category_names = {
        5: "Algodão herbáceo (em caroço)",
        6: "Algodão arbóreo",
        7: "Cana de açúcar",
        8: "Óleo (de soja)",
    }
    crop_classification = {
        "id": 782,
        "categorias": [
            {"id": category_id, "nome": name}
            for category_id, name in category_names.items()
        ],
    }
    put(
        "meta.json",
        json.dumps(
            {
                "classificacoes": [
                    {"id": "81", "categorias": [{"id": 1, "nome": "Soja"}]},
                    crop_classification,
                ]
            }
        ),
    )
    actual = {
        crop: values
        for crop, *values in resolve_crop_category_ids(
            read_categories(folder / "meta.json")
        ).collect()
    }
    assert actual == {
        crop: [category_id, None] for crop, category_id in CONFIGURED_IDS.items()
    } | {"algodao": [5, "algodao herbaceo"]}


@pytest.mark.parametrize("name", ["absent.json", "broken.json"])
def test_missing_or_malformed_metadata_falls_back_to_configured_ids(put, folder, name):
    put("broken.json", '{"classificacoes": [{"id"')
    category_ids = resolve_crop_category_ids(read_categories(folder / name))
    assert (
        dict(collect_sorted_rows(category_ids, "cultura", "category_id"))
        == CONFIGURED_IDS
    )


def test_split_rerun_writes_only_missing_crop_partitions(spark, tmp_path):
    output_dir = tmp_path / "split"
    write_landing_table(
        tmp_path / "first",
        feeds.ZONING,
        [{"nome_cultura": "Milho-Soja", "geocodigo": " 1;\n", "dec2": "20"}],
    )
    write_landing_table(
        tmp_path / "second",
        feeds.ZONING,
        [{"nome_cultura": "Soja"}, {"nome_cultura": "strigosa", "dec1": "NA"}],
    )
    split_risk_by_crop(spark, str(tmp_path / "first"), str(output_dir))
    df = split_risk_by_crop(spark, str(tmp_path / "second"), str(output_dir))
    assert collect_sorted_rows(df, "cultura", "geocodigo", "filled_periods") == [
        ("milho", " 1;\n", 1),
        ("soja", " 1;\n", 1),
        ("trigo", None, 0),
    ]
    assert len(list(output_dir.glob("cultura=*"))) == 3
