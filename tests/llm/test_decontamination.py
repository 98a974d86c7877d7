import pyarrow as pa
import pytest

from loanloom.llm import decontamination, queries
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.kernels import templates
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents
from tests.support import make_df

# All benchmark questions in this module are synthetic.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} rides {3} {4} to the same market. "
    "How much further than {0} does {1} travel on the way there?"
)
BENCHMARK_ITEMS = [
    (10, QUESTION_TEMPLATE.format("Alice", "Bob", 3, 12, "miles")),
    (20, "Which river flows through the old town?"),
    (30, "Is it true?"),
    (40, "1 2 3 5 8 13 21 34 55 89 144 233 377 610"),
    (50, "春の川は山から海まで静かに流れていきます"),
    (60, None),
    (None, "an item without an id that nobody can be said to have leaked at all"),
]

CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], (10, False)),
    "lower case": (BENCHMARK_ITEMS[0][1].lower(), (10, False)),
    "upper case": (BENCHMARK_ITEMS[0][1].upper(), (10, False)),
    "title case": (BENCHMARK_ITEMS[0][1].title(), (10, False)),
    "other spacing": (
        BENCHMARK_ITEMS[0][1].replace(" ", "\n  ").replace(".", ";"),
        (10, False),
    ),
    "a long part": (" ".join(BENCHMARK_ITEMS[0][1].split()[5:20]), (10, False)),
    "new values": (
        QUESTION_TEMPLATE.format("Zoë", "Kim", "1,250.5", 7, "km"),
        (10, True),
    ),
    "longer values": (
        QUESTION_TEMPLATE.format("Mary Ann", "Li", "twenty-five", 9, "feet"),
        (10, True),
    ),
    "one name for two": (QUESTION_TEMPLATE.format("Kim", "Kim", 4, 7, "km"), None),
    "two names for one": (
        QUESTION_TEMPLATE.replace("than {0}", "than Noor").format(
            "Zoë", "Kim", 4, 7, "km"
        ),
        None,
    ),
    "mixed units": (
        QUESTION_TEMPLATE.replace("{3} {4}", "{3} kg").format("Zoë", "Kim", 4, 7, "km"),
        None,
    ),
    "a short part": (" ".join(BENCHMARK_ITEMS[0][1].split()[4:13]), None),
    "a short item": (BENCHMARK_ITEMS[1][1], (20, False)),
    "most of a short item": ("Which river flows through the old forest?", None),
    "too short an item": (BENCHMARK_ITEMS[2][1], None),
    "the same numbers": (BENCHMARK_ITEMS[3][1], (40, False)),
    "other numbers": (" ".join(map(str, range(100, 130))), None),
    "no spaces": (f"昔{BENCHMARK_ITEMS[4][1]}ね", (50, False)),
    "no id": (BENCHMARK_ITEMS[6][1], None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(
        spark, "item_id long, text string", [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]]
    )


@pytest.fixture(scope="module")
def planted(spark):
    return make_documents(
        spark, (f"some words before: {text} and after" for text, _ in CASES.values())
    )


@pytest.fixture(scope="module")
def leaks(planted, benchmark):
    result = find_contamination(planted, benchmark)
    return collect_by_id(result.filter("contaminated"), "item_id", "reparameterised")


@pytest.mark.parametrize("case", CASES)
def test_injected_text_has_expected_contamination(leaks, case):
    assert leaks.get(list(CASES).index(case)) == CASES[case][1]


def test_saturated_bloom_filter_does_not_change_results(
    planted, benchmark, leaks, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", 64)
    result = find_contamination(planted, benchmark)
    assert (
        collect_by_id(result.filter("contaminated"), "item_id", "reparameterised")
        == leaks
    )


def test_slots_are_typed_and_do_not_cross_text_boundaries():
    _, template = templates.read(
        pa.array(["The Red Sea is 2.5 km deep, km by km 7", "km Nile"])
    )
    slot_types = "".join(".#NU"[slot & 3] for slot in template.slots.tolist())
    assert (slot_types, template.offsets.tolist()) == (".N.#U....#.N", [0, 10, 12])


def test_handles_edge_cases_and_empty_input(spark, benchmark):
    docs = corpus.make_edge_case_documents(spark)
    suffix_benchmark = make_df(
        spark, "item_id long, text string", [(1, corpus.LONG_TEXT[-219:])]
    )
    actual = collect_by_id(find_contamination(docs, suffix_benchmark), "contaminated")
    assert actual == {
        key: text == corpus.LONG_TEXT for key, text in corpus.EDGE_CASE_TEXTS.items()
    }
    assert not any(
        collect_by_id(
            find_contamination(docs, benchmark.filter("false")), "n_items"
        ).values()
    )
    assert find_contamination(docs.filter("false"), benchmark).isEmpty()


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    prefixes = [
        " ".join(corpus.tokenize(text, lower=True)[:13])
        for text in corpus.read_texts(medium_dir, "benchmark").values()
    ]
    expected = {}
    for doc_id, text in corpus.read_texts(medium_dir).items():
        normalized = " ".join(text.lower().split())
        expected[doc_id] = any(prefix.lower() in normalized for prefix in prefixes)
    assert (
        collect_by_id(
            queries.benchmark_contamination(spark, medium_dir), "contaminated"
        )
        == expected
    )
