"""Declared schemas: the flat vehicle field table, code dictionaries and region coordinates.

The vehicle register has 71 flat columns. Each comes from one JSON path of a raw
registry record; most flat names are the attribute name with ``-`` turned into ``_``,
a few are renamed. Everything else (the raw record schema, the all-text schema used
for validation, the DDL-like column list) is generated from the one table below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 71 register columns in register order: (JSON path of the raw record, flat column, type).
# Paths and names are the registry's own and must stay as written, including the
# spelling "transaportu".
VEHICLE_FIELDS: list[tuple[str, str, str]] = [
    ("id", "id", "string"),
    ("type", "type", "string"),
    ("links.self", "link_self", "string"),
    ("attributes.marka", "marka", "string"),
    ("attributes.kategoria-pojazdu", "kategoria_pojazdu", "string"),
    ("attributes.typ", "typ_attr", "string"),
    ("attributes.model", "model", "string"),
    ("attributes.wariant", "wariant", "string"),
    ("attributes.wersja", "wersja", "string"),
    ("attributes.rodzaj-pojazdu", "rodzaj_pojazdu", "string"),
    ("attributes.podrodzaj-pojazdu", "podrodzaj_pojazdu", "string"),
    ("attributes.przeznaczenie-pojazdu", "przeznaczenie_pojazdu", "string"),
    ("attributes.pochodzenie-pojazdu", "pochodzenie_pojazdu", "string"),
    ("attributes.rodzaj-tabliczki-znamionowej", "rodzaj_tabliczki_znamionowej", "string"),
    ("attributes.sposob-produkcji", "sposob_produkcji", "string"),
    ("attributes.rok-produkcji", "rok_produkcji", "string"),
    ("attributes.data-pierwszej-rejestracji-w-kraju", "data_pierwszej_rejestracji_w_kraju", "date"),
    ("attributes.data-ostatniej-rejestracji-w-kraju", "data_ostatniej_rejestracji_w_kraju", "date"),
    ("attributes.data-rejestracji-za-granica", "data_rejestracji_za_granica", "date"),
    ("attributes.pojemnosc-skokowa-silnika", "pojemnosc_skokowa_silnika", "double"),
    ("attributes.stosunek-mocy-silnika-do-masy-wlasnej-motocykle", "stosunek_mocy_do_masy_motocykle", "double"),
    ("attributes.moc-netto-silnika", "moc_netto_silnika", "double"),
    ("attributes.moc-netto-silnika-hybrydowego", "moc_netto_silnika_hybrydowego", "double"),
    ("attributes.masa-wlasna", "masa_wlasna", "int"),
    ("attributes.masa-pojazdu-gotowego-do-jazdy", "masa_gotowa_do_jazdy", "int"),
    ("attributes.dopuszczalna-masa-calkowita", "dmc", "int"),
    ("attributes.max-masa-calkowita", "max_dmc", "int"),
    ("attributes.dopuszczalna-ladownosc", "dopuszczalna_ladownosc", "int"),
    ("attributes.max-ladownosc", "max_ladownosc", "int"),
    ("attributes.dopuszczalna-masa-calkowita-zespolu-pojazdow", "dmc_zespolu", "int"),
    ("attributes.liczba-osi", "liczba_osi", "int"),
    ("attributes.dopuszczalny-nacisk-osi", "dopuszczalny_nacisk_osi", "double"),
    ("attributes.maksymalny-nacisk-osi", "maksymalny_nacisk_osi", "double"),
    ("attributes.max-masa-calkowita-przyczepy-z-hamulcem", "max_masa_przyczepy_z_hamulcem", "int"),
    ("attributes.max-masa-calkowita-przyczepy-bez-hamulca", "max_masa_przyczepy_bez_hamulca", "int"),
    ("attributes.liczba-miejsc-ogolem", "liczba_miejsc_ogolem", "int"),
    ("attributes.liczba-miejsc-siedzacych", "liczba_miejsc_siedzacych", "int"),
    ("attributes.liczba-miejsc-stojacych", "liczba_miejsc_stojacych", "int"),
    ("attributes.rodzaj-paliwa", "rodzaj_paliwa", "string"),
    ("attributes.rodzaj-pierwszego-paliwa-alternatywnego", "paliwo_alt_1", "string"),
    ("attributes.rodzaj-drugiego-paliwa-alternatywnego", "paliwo_alt_2", "string"),
    ("attributes.srednie-zuzycie-paliwa", "srednie_zuzycie_paliwa", "double"),
    ("attributes.poziom-emisji-co2", "poziom_emisji_co2", "double"),
    ("attributes.rodzaj-zawieszenia", "rodzaj_zawieszenia", "string"),
    ("attributes.wyposazenie-i-rodzaj-urzadzenia-radarowego", "urzadzenie_radarowe", "string"),
    ("attributes.hak", "hak", "boolean"),
    ("attributes.kierownica-po-prawej-stronie", "kierownica_po_prawej", "boolean"),
    ("attributes.kierownica-po-prawej-stronie-pierwotnie", "kierownica_po_prawej_pierwotnie", "boolean"),
    ("attributes.katalizator-pochlaniacz", "katalizator_pochlaniacz", "boolean"),
    ("attributes.nazwa-producenta", "nazwa_producenta", "string"),
    ("attributes.kod-instytutu-transaportu-samochodowego", "kod_its", "string"),
    ("attributes.rozstaw-kol-osi-kierowanej-pozostalych-osi", "rozstaw_kol_osi_kierowanej_pozostalych", "double"),
    ("attributes.max-rozstaw-kol", "max_rozstaw_kol", "int"),
    ("attributes.avg-rozstaw-kol", "avg_rozstaw_kol", "int"),
    ("attributes.min-rozstaw-kol", "min_rozstaw_kol", "int"),
    ("attributes.redukcja-emisji-spalin", "redukcja_emisji_spalin", "string"),
    ("attributes.data-pierwszej-rejestracji", "data_pierwszej_rejestracji", "date"),
    ("attributes.rodzaj-kodowania-rodzaj-podrodzaj-przeznaczenie", "rodzaj_kodowania", "string"),
    ("attributes.kod-rodzaj-podrodzaj-przeznaczenie", "kod_rodzaj_podrodzaj_przeznaczenie", "string"),
    ("attributes.data-wyrejestrowania-pojazdu", "data_wyrejestrowania_pojazdu", "date"),
    ("attributes.przyczyna-wyrejestrowania-pojazdu", "przyczyna_wyrejestrowania_pojazdu", "string"),
    ("attributes.data-wprowadzenia-danych", "data_wprowadzenia_danych", "date"),
    ("attributes.rejestracja-wojewodztwo", "rejestracja_wojewodztwo", "string"),
    ("attributes.rejestracja-gmina", "rejestracja_gmina", "string"),
    ("attributes.rejestracja-powiat", "rejestracja_powiat", "string"),
    ("attributes.wlasciciel-wojewodztwo", "wlasciciel_wojewodztwo", "string"),
    ("attributes.wlasciciel-powiat", "wlasciciel_powiat", "string"),
    ("attributes.wlasciciel-gmina", "wlasciciel_gmina", "string"),
    ("attributes.wlasciciel-wojewodztwo-kod", "wlasciciel_wojewodztwo_kod", "string"),
    ("attributes.wojewodztwo-kod", "wojewodztwo_kod", "string"),
    ("attributes.poziom-emisji-co2-paliwo-alternatywne-1", "poziom_emisji_co2_paliwo_alt_1", "double"),
]

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}

KEY = "id"
REGION = "wojewodztwo_kod"
FIRST_REGISTRATION = "data_pierwszej_rejestracji_w_kraju"
REGISTER_COLUMNS: list[str] = [name for _, name, _ in VEHICLE_FIELDS]
ATTRIBUTE_KEYS: list[str] = [p.split(".", 1)[1] for p, _, _ in VEHICLE_FIELDS if p.startswith("attributes.")]

# The column subset most register-level queries report.
VERSION_COLUMNS: list[str] = [
    "id",
    "marka",
    "rodzaj_paliwa",
    "masa_wlasna",
    "data_ostatniej_rejestracji_w_kraju",
    "data_wyrejestrowania_pojazdu",
    "przyczyna_wyrejestrowania_pojazdu",
    "data_wprowadzenia_danych",
    "wlasciciel_wojewodztwo_kod",
    "wojewodztwo_kod",
]


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPES[kind]


def register_schema() -> T.StructType:
    """Flat register schema, 71 nullable columns in register order."""
    return T.StructType([T.StructField(name, spark_type(kind), True) for _, name, kind in VEHICLE_FIELDS])


#: JSON paths of the string columns.
TEXT_PATHS = [path for path, _, kind in VEHICLE_FIELDS if kind == "string"]


def raw_vehicle_schema(all_text: bool = False) -> T.StructType:
    """Nested schema of one raw registry record.

    With ``all_text`` every leaf is a string, which keeps each value's JSON text and
    lets validation tell an absent or null value from one the typed parse rejected.
    """
    top: list[T.StructField] = []
    attrs: list[T.StructField] = []
    links: list[T.StructField] = []
    for path, _, kind in VEHICLE_FIELDS:
        dtype = T.StringType() if all_text else spark_type(kind)
        head, _, leaf = path.partition(".")
        if not leaf:
            top.append(T.StructField(head, dtype, True))
        elif head == "attributes":
            attrs.append(T.StructField(leaf, dtype, True))
        else:
            links.append(T.StructField(leaf, dtype, True))
    return T.StructType(
        top
        + [
            T.StructField("attributes", T.StructType(attrs), True),
            T.StructField("links", T.StructType(links), True),
        ]
    )


# Landed raw lines: one NDJSON record per row with the metadata of its file.
LINE_COLUMNS = [
    "line_id",
    "batch_id",
    "pipeline",
    "run_date",
    "window_from",
    "window_to",
    "region_arg",
    "source_file",
    "line_no",
    "landed_at",
    "line",
]

# One code dictionary document: data.{id, type, links.self, attributes.dostepne-rekordy-slownika[]}.
DICTIONARY_ENTRY = T.StructType(
    [
        T.StructField("klucz-slownika", T.StringType(), True),
        T.StructField("wartosc-slownika", T.StringType(), True),
        T.StructField("liczba-wystapien", T.LongType(), True),
    ]
)
DICTIONARY_DOC = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("id", T.StringType(), True),
                    T.StructField("type", T.StringType(), True),
                    T.StructField("links", T.StructType([T.StructField("self", T.StringType(), True)]), True),
                    T.StructField(
                        "attributes",
                        T.StructType(
                            [T.StructField("dostepne-rekordy-slownika", T.ArrayType(DICTIONARY_ENTRY, True), True)]
                        ),
                        True,
                    ),
                ]
            ),
            True,
        )
    ]
)

DICTIONARY_FLAT_COLUMNS = ["id_slownika", "link_do_slownika", "klucz_slownika", "wartosc_slownika", "liczba_wystapien"]

# The six code dictionaries the registry publishes.
DICTIONARIES = ["wojewodztwa", "marka", "rodzaj-pojazdu", "rodzaj-paliwa", "pochodzenie-pojazdu", "sposob-produkcji"]

COORD = T.DecimalType(9, 6)
REGION_COORDS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("capital_city", T.StringType(), False),
        T.StructField("voivodeship_central_lat", COORD, False),
        T.StructField("voivodeship_central_long", COORD, False),
        T.StructField("capital_city_lat", COORD, False),
        T.StructField("capital_city_long", COORD, False),
        T.StructField("region_code", T.StringType(), True),
    ]
)
