"""Test ingestion of raw CSV files into the store. All names and passports are synthetic."""

import json
from datetime import date

import pytest
from airside.plans import imports, preparation, profiles, registers
from tests.support import to_multiset, collect_rows

RAW_FILES = {
    "codes": 'ident,airport_type,airport_name,iso_country,iata_code\n1,large_airport," Harbour, ""Main"" ",NA,AAA\n'
    "2,large_airport,Bare,AU,BBB\n3,large_airport,Siteless,AU,CCC\n4,heliport,Pad,AU,DDD\n"
    "5,large_airport,Zero,AU,0\n6,large_airport,Blank,AU,\n7,large_airport,Long,AU,EEEE\n",
    "sites": "site_id,iata_code\n1,AAA\n2,AAA\n3,BBB\n4,\n",
    "runways": "runway_id,airport_ref\n1,1\n2,1.0\n3,2\n4,\n5,99\n6,4\n",
}
FIXED_FILES = {
    "airlines": "\ufeffName,Fleet\nAir A,2.0\nAir B,many\n",
    "airplane_models": "Model,Code,Seats,Crew\nM1,026,8,1\n",
    "aircraft": "a,b,c,d\nAC1,Air A,M1,2001-02-03\nAC2,Air B,M1,\nAC3,,,\n",
    "people": "a,b,c,d,e\nAnn,Zed,2000-01-01,AUS,P1\nAnn,NA,,AUS,P1\nAnn,NA,,AUS,P1\nBo,Ng,2023-02-30,AUST,P2\n",
    "staff": "a,b,c,d\nP1,AUS,7,Air A\nP1,AUS,7.0,Air A\nP2,AUS,8,Air A\nP1,,9,Air A\n",
}


def write_csv_files(directory, files):
    for name, content in files.items():
        (directory / f"{name}.csv").write_text(content, encoding="utf-8")
    return [str(directory / f"{name}.csv") for name in files]


def test_builds_airport_table_from_raw_files(spark, tmp_path, reports):
    raw_paths = write_csv_files(tmp_path, RAW_FILES)
    output_dir = str(tmp_path / "out")
    airport_name = ' Harbour, "Main" '

    large_airports_df = preparation.write_large_airports(
        spark, raw_paths[0], output_dir
    )
    assert {code for *_, code in collect_rows(large_airports_df)} == {
        "AAA",
        "BBB",
        "CCC",
        "EEEE",
    }

    runway_counts_df = preparation.write_runway_counts(spark, *raw_paths, output_dir)
    assert to_multiset(collect_rows(runway_counts_df)) == to_multiset(
        [("AAA", 2), ("AAA", 1), ("BBB", None), ("CCC", None), ("EEEE", None)]
    )
    assert reports("non-null values in the runway counts") == [
        {"iata_code": 5, "runway_count": 2}
    ]

    assert preparation.write_airports(spark, *raw_paths, output_dir).count() == 5
    assert sorted(
        collect_rows(
            imports.import_table(spark, "airports", output_dir, str(tmp_path / "store"))
        )
    ) == [
        ("AAA", airport_name, "NA", 2, "TBD"),
        ("BBB", "Bare", "AU", None, "TBD"),
        ("CCC", "Siteless", "AU", None, "TBD"),
    ]


def test_accepts_short_headers_from_public_airport_dataset(spark, tmp_path):
    files = {
        "codes": "type,name,iso_country,iata_code\nlarge_airport,Harbour,AU,AAA\n",
        "sites": "id,iata_code\n1,AAA\n",
        "runways": "id,airport_ref\n7,1\n",
    }
    airports_df = preparation.write_airports(
        spark, *write_csv_files(tmp_path, files), str(tmp_path / "out")
    )
    assert collect_rows(airports_df) == [("AAA", "Harbour", "AU", 1, "TBD")]


def test_country_file_is_converted_to_utf_8(spark, tmp_path):
    raw_csv = 'iso2,iso3,country\nCI,CIV,"Côte, \\n"\nNA,NAM,\nXX,,Nowhere\n'
    (tmp_path / "raw.csv").write_text(raw_csv, encoding="latin-1")
    countries_df = preparation.write_countries(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "out")
    )
    assert sorted(collect_rows(countries_df)) == [("CIV", "Côte, \\n"), ("NAM", None)]
    assert "Côte".encode() in b"".join(
        file.read_bytes() for file in tmp_path.glob("out/*/*.csv")
    )


def test_reported_output_dir_contains_only_latest_fleet_as_csv(
    spark, dataset, tmp_path, reports
):
    for size in (3, 2):
        data_dir = dataset(airlines=[("A", size)], airplane_models=[("M",)])
        fleet_df = registers.build_fleet(spark, data_dir, target=str(tmp_path))
    output_df = spark.read.csv(reports("output written")[-1]["folder"], header=True)
    assert (output_df.columns, output_df.count()) == (fleet_df.columns, 2)


def test_float_like_codes_are_inferred_as_strings(spark, tmp_path):
    write_csv_files(
        tmp_path, {"t": "code,large\n320,2147483647\n77F,2147483648\n74D,1\n"}
    )
    column_types_df = profiles.csv_column_types(spark, str(tmp_path))
    assert sorted(collect_rows(column_types_df)) == [
        ("t", "code", "string", 3),
        ("t", "large", "string", 3),
    ]


def test_import_of_empty_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        imports.import_folder(spark, str(tmp_path), str(tmp_path / "store"))


def test_column_types_are_inferred_from_all_values(spark, tmp_path):
    write_csv_files(
        tmp_path,
        {
            "t": 'n,day,near.day,code,none\n1,2020-01-02,2020-01-02,026,\n-2,,2023-02-30,"Q,\n8",\n'
        },
    )
    assert sorted(collect_rows(profiles.csv_column_types(spark, str(tmp_path)))) == [
        ("t", "code", "string", 2),
        ("t", "day", "date", 1),
        ("t", "n", "int", 2),
        ("t", "near.day", "string", 2),
        ("t", "none", "string", 0),
    ]
