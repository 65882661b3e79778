import pytest

from tests.llm import corpus

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "HTTP://WWW.Example.ORG/es/Ä?x=/en/1#y",
    "http://example.org",
    "http://example.org?/es/",
    "http://notexample.org/es/",
    "http://example.org:8080/es/",
    "http://org/",
    "http://.com/de/",
    "x://É.COM/de/http://org/",
    "http://a.com/fr/\nline",
    f"http://{'a.' * 5000}example.org/en/12",
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    license_texts = [
        "CC BY cc-by-NC, cc by by",
        "mit_license! The GNU\nGeneral Public License; apache licensed éMIT license",
    ]
    documents = corpus.make_documents_table(
        [*corpus.EDGE_CASE_TEXTS, *license_texts, corpus.prose(0, 30_000)]
    )
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents,
        range(0, 15, 2),
        EDGE_CASE_URLS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write_corpus(
        tmp_path_factory.mktemp("empty_corpus"), corpus.make_documents_table([])
    )


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
