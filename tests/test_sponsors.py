import random
from datetime import timedelta
from pathlib import Path

import pytest

from hireloom.operators import best_matches, similarity
from hireloom.plans import sponsors
from hireloom.session import materialize
from hireloom.sources.registers import read_download, parse_register_entries
from hireloom.sources.tables import JOBS, SPONSOR_LINES
from tests.support import NOON, make_df, job, register, values


def score(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    max_length = max(len(left), len(right))
    return (
        (200 * (max_length - row[-1]) + max_length) // (2 * max_length)
        if max_length
        else 100
    )


@pytest.fixture(scope="module")
def scored_pairs() -> list[tuple[str, str, int]]:
    """Score all pairs from two sets of misspelled stems, ranging from empty to longer than a machine word."""
    rng, alphabet = random.Random(3), "abcdé한😀 "
    stems = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 2, 4, 7, 8, 12, 16, 31, 33, 64, 70, 210)
    ]

    def add_typos(text: str) -> str:
        for _ in range(rng.choice([0, 1, 2, len(text) // 5, len(text) // 2])):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    names, others = (
        {add_typos(stem) for stem in stems for _ in range(5)} for _ in range(2)
    )
    return [(name, other, score(name, other)) for name in names for other in others]


@pytest.mark.parametrize("min_score", [30, 50, 74, 75, 80, 95, 100])
def test_similarity_join_matches_brute_force(
    spark, scored_pairs, min_score, monkeypatch
):
    monkeypatch.setattr(similarity, "NAMES_PER_TILE", 3)
    pairs_df = spark.createDataFrame(
        scored_pairs, "name STRING, other STRING, score INT"
    )
    matches_df = similarity.similar_names(
        pairs_df.select("name").distinct(),
        pairs_df.select("other").distinct(),
        min_score,
    )
    assert values(matches_df, "name other score") == sorted(
        pair for pair in scored_pairs if pair[2] >= min_score
    )


def test_parses_register_csv_with_irregular_quoting(spark, tmp_path):
    lines = [
        '"A, ""B"" Ltd", Leeds ,,x,y,extra',
        'mid"dle, quo"te,,,,',
        "",
        "too,short",
        'a,b,c,d,"open, to the end',
        '"a,b,c,d,e',
    ]
    (tmp_path / "uk.csv").write_bytes(
        "\r\n".join(["\ufeffName,Town,County,Rating,Route", *lines]).encode()
    )
    entries_df = parse_register_entries(
        read_download(spark, str(tmp_path / "uk.csv"), "uk", "united kingdom")
    )
    assert values(entries_df, "line_no organisation_name town_city route") == [
        (2, 'A, "B" Ltd', "Leeds", "y"),
        (3, "middle, quote", "", ""),
        (6, "a", "b", "open, to the end"),
    ]


def test_refresh_retains_two_files_and_rejects_empty_register(spark, store_of):
    store = store_of()

    def refresh(day_offset: int, *lines: str) -> sponsors.RefreshResult:
        download = register(
            "UK / main", list(lines), downloaded_at=NOON + timedelta(days=day_offset)
        )
        return sponsors.refresh_registers(
            store, make_df(spark, SPONSOR_LINES, download)
        )

    results = [
        refresh(0, "First,,,,"),
        refresh(1, "Second,,,,"),
        refresh(2, '"Th""ird",a,b,c,'),
        refresh(3, "short"),
    ]
    assert [result.rejected for result in results] == [[], [], [], ["UK / main"]]
    assert [[path[-10:] for path in result.expired_files] for result in results] == [
        [],
        [],
        ["2025-03-04"],
        [],
    ]
    assert values(
        sponsors.read_current_registers(store), "provider_id organisation_name route"
    ) == [("UK / main", 'Th"ird', "")]

    register_row = store.read(sponsors.REGISTERS).first()
    assert (register_row.current_file[-10:], register_row.previous_file[-10:]) == (
        "2025-03-06",
        "2025-03-05",
    )
    assert next(
        Path(register_row.current_file).glob("*.csv")
    ).read_text().splitlines() == [
        '"organisation_name","town_city","county","type_rating","route"',
        '"Th""ird","a","b","c",""',
    ]


def test_jobs_get_two_sponsor_names_only_for_two_perfect_matches(spark, store_of):
    nl_register = register(
        "nl", ["THE ACME GROUP,,,,"], first_line_id=10, country_key="netherlands"
    )
    store = store_of(
        jobs=[
            job("a"),
            job("b", employer="Boltz Ltd"),
            job("c", employer=" "),
            job("d", employer="The Company"),
        ],
        sponsor_lines=register(
            "uk",
            [
                "Acme Ltd,,,,",
                "Acme Ltd,,,,",
                "Bolts,,,,",
                "Acmes,,,,",
                "UK Holdings,,,,",
            ],
        )
        + nl_register,
    )
    sponsors.match_sponsors(store)
    assert values(store.read(JOBS), "id sponsor_match_score sponsor_names") == [
        ("a", 100, ["Acme Ltd", "THE ACME GROUP"]),
        ("b", 80, ["Bolts"]),
        ("c", 0, None),
        ("d", 100, ["UK Holdings"]),
    ]
    nl_matches_df = sponsors.sponsor_search(
        spark, store.data_dir, min_score=90, limit=1, country=" Netherlands"
    )
    assert values(nl_matches_df, "employer organisation_name rank") == [
        ("Acme", "THE ACME GROUP", 1)
    ]


def test_rematch_uses_stored_registers_and_preserves_matches_on_empty_download(
    spark, store_of
):
    store = store_of(jobs=[job("acme"), job("zenith", employer="Zenith")])
    first_download = register("uk", ["Acme Ltd,,,A,W"]) + register(
        "nl", ["Zenith,,,A,W"], 10, country_key="netherlands"
    )
    sponsors.rematch_sponsors(store, make_df(spark, SPONSOR_LINES, first_download))
    assert values(
        sponsors.sponsor_search(spark, store.root, country="uk"), "employer score"
    ) == [("Acme", 100)]

    second_download = register("uk", []) + register("nl", ["Zenits,,,A,W"], 10)
    refresh_result, changes_df = sponsors.rematch_sponsors(
        store, make_df(spark, SPONSOR_LINES, second_download)
    )
    assert (
        refresh_result.rejected == ["uk"] and "no sponsor" in refresh_result.errors[0]
    )
    assert values(
        changes_df, "job_id score_before score_after category_after changed"
    ) == [
        ("acme", 100, 100, "confirmed", False),
        ("zenith", 100, 83, "potential", True),
    ]
    assert values(store.read(JOBS), "id sponsor_names") == [
        ("acme", ["Acme Ltd"]),
        ("zenith", ["Zenits"]),
    ]
    assert values(spark.read.parquet(store.last_change(JOBS)[-1]), "id") == ["zenith"]


@pytest.fixture
def compared(monkeypatch) -> list[tuple[list, list]]:
    """Record the names on both sides of every similarity join."""
    calls = []
    original_similar_names = similarity.similar_names

    def similar_names_spy(names_df, others_df, min_score):
        calls.append((values(names_df, "name"), values(others_df, "other")))
        return original_similar_names(names_df, others_df, min_score)

    monkeypatch.setattr(similarity, "similar_names", similar_names_spy)
    return calls


def collect_cached_pairs(
    store, names, sponsor_names, min_score=50, needed=1
) -> list[tuple]:
    data_by_schema = {"name STRING": names, "other STRING": sponsor_names}
    input_dfs = [
        store.spark.createDataFrame(zip(data), schema)
        for schema, data in data_by_schema.items()
    ]
    return values(
        sponsors.remembered_pairs(
            store, *map(materialize, input_dfs), min_score, needed
        ),
        "name other score",
    )


def test_compares_only_new_names_new_sponsors_and_invalidated_matches(
    store_of, compared, monkeypatch
):
    monkeypatch.setattr(best_matches, "KEPT_PER_NAME", 1)
    store, names = store_of(), ["acme", "zenith"]
    collect_cached_pairs(store, names, ["acme", "acne", "zenits"])
    version = store.version
    assert collect_cached_pairs(store, names, ["zenits", "acne", "acme"]) == [
        ("acme", "acme", 100),
        ("zenith", "zenits", 83),
    ]
    assert (len(compared), store.version) == (1, version)

    matches = collect_cached_pairs(
        store, [*names, "bolt"], ["acne", "zenith", "zenits"]
    )
    assert matches == [("acme", "acne", 75), ("zenith", "zenith", 100)]
    assert compared[1:] == [
        (names, ["zenith"]),
        (["acme", "bolt"], ["acne", "zenith", "zenits"]),
    ]


def test_register_change_regroups_only_affected_names(store_of, monkeypatch):
    store = store_of()
    names = ["acme", "bolt", "zenith"]
    regrouped_names = []
    original_packed = best_matches._packed
    collect_cached_pairs(store, names, ["acme", "acne", "bolts"])

    def packed_spy(thresholds_df, pairs_df, top_k):
        regrouped_names.extend(values(thresholds_df, "name"))
        return original_packed(thresholds_df, pairs_df, top_k)

    monkeypatch.setattr(best_matches, "_packed", packed_spy)
    matches = collect_cached_pairs(store, names, ["acne", "bolts", "zenits"])
    assert matches == [
        ("acme", "acne", 75),
        ("bolt", "bolts", 80),
        ("zenith", "zenits", 83),
    ]
    assert regrouped_names == ["acme", "zenith"]


def test_cached_pairs_match_brute_force_across_register_changes(store_of, monkeypatch):
    monkeypatch.setattr(best_matches, "KEPT_PER_NAME", 3)
    rng, store = random.Random(6), store_of()
    name_pool = sorted(
        {"".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(150)}
    )
    for n_sponsors, min_score, top_k in [
        (60, 70, 1),
        (70, 40, 2),
        (0, 50, 1),
        (40, 60, 1),
        (50, 50, 5),
    ]:
        names, sponsor_names, expected = (
            rng.sample(name_pool, 80),
            rng.sample(name_pool, n_sponsors),
            [],
        )
        for name in names:
            scores = {sponsor: score(name, sponsor) for sponsor in sponsor_names}
            threshold = max(
                [min_score, *sorted(scores.values(), reverse=True)[top_k - 1 : top_k]]
            )
            expected += [
                (name, sponsor, pair_score)
                for sponsor, pair_score in scores.items()
                if pair_score >= threshold
            ]
        assert collect_cached_pairs(
            store, names, sponsor_names, min_score, top_k
        ) == sorted(expected)
