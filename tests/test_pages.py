from html.parser import HTMLParser

import pyarrow.parquet as pq

from hireloom.functions.markup import parse_html, text_of
from hireloom.operators import drafts, pages
from hireloom.plans import crawl
from hireloom.sources.tables import CRAWL_PAGES, JOBS
from tests.support import make_df, job, page, values

GRADUATE_LIST_HTML = """<article><h2>Careers fair</h2></article>
<article wire:key="1"><figure><img alt=" R&amp;D Ltd "></figure><h2><a href="../jobs/1"> Baker\n</a></h2><h3>Food</h3>
<div>Deadline: 1 May\n<span>Soon</span></div>
<dl><dt> Salary <dd>£20k \n a year<dt>Location</dt><dt>Starting</dt><dd> </dd></dl></article>
<!-- <article wire:key="2"></article> --><article wire:key="3"></article>
<article wire:key="4"><h2><a href="/jobs/1/#top">Baker</a></h2></article>"""


def make_graduate_pages(spark):
    def make_detail_page(page_id, text, status=200):
        html = f'<div class="wide body-content"> {text} </div>'
        return page(
            page_id,
            "gradcracker",
            "detail",
            "https://grad.example/jobs/1",
            html,
            status,
        )

    list_page = page(
        1,
        "gradcracker",
        "list",
        "https://grad.example/search/all?q=x",
        GRADUATE_LIST_HTML,
    )
    return make_df(
        spark,
        CRAWL_PAGES,
        [
            list_page,
            make_detail_page(2, "old"),
            make_detail_page(3, "<p>new</p>"),
            make_detail_page(4, "error", 500),
        ],
    )


def test_result_cards_use_first_matching_selector(spark):
    html = """<article class="job-item"><h3><a>Other layout</a></h3><p class="corp">X</p></article>
    <div class="item"><h3><a href="/1">No employer</a></h3></div>
    <div class="item x"><h4><a href="/2">A <em>&amp;</em>\n B</a></h4><a class="tit">Later</a>
        <p class="corp">회사</p><p class="wage"> </p><p class="pay">1</p></div>
    <div class="item"><a class="tit" href="">C</a><strong class="name">Y</strong><i class="date">~5/1</i></div>"""
    page_rows = [
        page(1, "albamon", "list", "https://a.example/s?q=1", html),
        page(2, "albamon", "list", "https://a.example/s", None),
        page(
            3,
            "albamon",
            "list",
            "https://a.example/s",
            "<div class='item'><a &#" + "9" * 5000 + "; <![bad",
        ),
    ]
    assert values(
        pages.extract_result_cards(make_df(spark, CRAWL_PAGES, page_rows)),
        "pos job_url title employer salary deadline",
    ) == [
        (2, "https://a.example/2", "A & B", "회사", None, None),
        (3, "https://a.example/s?q=1", "C", "Y", None, "~5/1"),
    ]


def test_graduate_listings_use_description_from_latest_successful_fetch(spark):
    listings_df = pages.graduate_listings(make_graduate_pages(spark)).filter("pos < 3")
    assert values(
        listings_df,
        "pos job_url title employer disciplines deadline salary location starting job_description",
    ) == [
        (
            1,
            "https://grad.example/jobs/1",
            "Baker",
            "R&D Ltd",
            "Food",
            "1 May",
            "£20k a year",
            None,
            None,
            "new",
        ),
        (
            2,
            None,
            "Unknown Title",
            "Unknown Employer",
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    ]


def test_crawl_frontier_ignores_url_fragment_and_trailing_slash(spark):
    cards_df = pages.extract_graduate_cards(make_graduate_pages(spark))
    for stored_url, is_known in [
        ("https://grad.example/jobs/1/#a", True),
        ("https://grad.example/JOBS/1", False),
    ]:
        frontier_df = pages.build_crawl_frontier(
            cards_df,
            make_df(
                spark,
                JOBS,
                [job("a", job_url=stored_url), job("b", job_url=f"{stored_url}#b")],
            ),
        )
        assert values(frontier_df, "url_key cards first_page_id is_known") == [
            ("https://grad.example/jobs/1", 2, 1, is_known)
        ]


def test_only_stub_descriptions_are_backfilled(store_of):
    html = f"<body>menu<MAIN><script>if (a < b) x()</script><p>{'word ' * 2000}</p></MAIN></body>"
    store = store_of(
        jobs=[
            job("a", job_description="stub"),
            job("b", job_description="x" * 100),
            job("c"),
        ],
        crawl_pages=[
            page(1, "indeed", "detail", f"https://board.example/{job_id}", html)
            for job_id in "ab"
        ],
    )
    crawl.backfill_job_descriptions(store)
    assert values(store.read(JOBS), "id job_description") == [
        ("a", "word " * 1600 + "..."),
        ("b", "x" * 100),
        ("c", None),
    ]


def test_page_content_strips_boilerplate_and_keeps_metadata(spark):
    full_html = """<head><title> Baker &amp; Co </title><meta name="description" content="Hi">
    <meta property="og:title" content=" "></head><body><nav><article>Menu</article></nav>
    <div class="x-posting">a \t b<div class="ad">Buy</div>!\n \n\nc</div><main>No"""
    minimal_html = "<title>T</title><p role='banner'>Welcome</p><p>Just text</p>"
    page_rows = [
        page(page_id, "indeed", "detail", "u", html)
        for page_id, html in enumerate([full_html, minimal_html, ""])
    ]
    contents_df = pages.extract_page_contents(make_df(spark, CRAWL_PAGES, page_rows))
    assert values(
        contents_df,
        "page_id page_title meta_description og_title content labelled_text",
    ) == [
        (
            0,
            "Baker & Co",
            "Hi",
            None,
            "a b!\n\nc",
            "Page Title: Baker & Co\nDescription: Hi\n\n---\n\na b!\n\nc",
        ),
        (1, "T", None, None, "Just text", "Page Title: T\n\n---\n\nJust text"),
        (2, None, None, None, "", ""),
    ]


def test_drafts_extract_fields_from_labels_and_phrases_and_leave_missing_fields_null(
    spark,
):
    labelled_html = """<title>Senior Data Engineer at Acme Ltd.</title><main><p>Location: Leeds, UK</p>
    <p>Salary: £50,000.50 a year. Closing date: 1 May 2025</p>\n<p>Skills: SQL, C++. Permanent, 5+ years.</p></main>"""
    prose_html = """<p>Bolt &amp; Sons is hiring a Junior Designer.
    You are based in Port Town and earn €30k - €35k per year.</p>"""
    page_rows = [
        page(page_id, "indeed", "detail", "u", html)
        for page_id, html in enumerate([labelled_html, prose_html, "<p>Hello</p>"])
    ]
    drafts_df = drafts.draft_listings(
        pages.extract_page_contents(make_df(spark, CRAWL_PAGES, page_rows))
    )
    assert values(drafts_df, "page_id title employer location salary deadline") == [
        (
            0,
            "Senior Data Engineer",
            "Acme Ltd.",
            "Leeds, UK",
            "£50,000.50 a year",
            "1 May 2025",
        ),
        (
            1,
            "Junior Designer",
            "Bolt & Sons",
            "Port Town",
            "€30k - €35k per year",
            None,
        ),
        (2, None, None, None, None, None),
    ]
    assert values(
        drafts_df, "page_id skills years_of_experience job_type job_level job_function"
    )[:2] == [
        (0, "SQL, C++", 5, "full-time", "senior", "data"),
        (1, None, None, None, "entry", "design"),
    ]


def test_drafts_match_stored_jobs_with_same_url(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    jobs_df = JOBS.read(spark, data_dir).selectExpr(
        "job_url", "title AS known_title", "employer AS known_employer"
    )
    joined_rows = (
        crawl.listing_draft_from_text(spark, data_dir)
        .join(jobs_df, "job_url")
        .filter("title IS NOT NULL")
        .collect()
    )

    def tokenize(*texts):
        return [(text or "").lower().split() for text in texts]

    matching_rows = [
        row
        for row in joined_rows
        if tokenize(row.title, row.employer)
        == tokenize(row.known_title, row.known_employer)
    ]
    assert len(matching_rows) > 0.9 * len(joined_rows) > 50


def test_missing_draft_fields_are_filled_from_cards(spark):
    pages_df = make_graduate_pages(spark)
    drafts_df = drafts.fill_missing_from_cards(
        drafts.draft_listings(pages.extract_page_contents(pages_df)),
        pages.extract_graduate_cards(pages_df),
    )
    assert values(drafts_df, "page_id salary deadline") == [
        (2, "£20k a year", "1 May"),
        (3, "£20k a year", "1 May"),
    ]


def test_parse_html_matches_stdlib_parser_on_sample_pages(test_data):
    for html in filter(
        None, pq.read_table(CRAWL_PAGES.path(test_data / "sf0.01"))["html"].to_pylist()
    ):
        stdlib_parser, tags, texts = HTMLParser(), [], []
        stdlib_parser.handle_starttag = lambda tag, attributes, acc=tags: acc.append(
            (tag, dict(attributes))
        )
        stdlib_parser.handle_data = texts.append
        stdlib_parser.feed(html)
        stdlib_parser.close()
        root, *elements = parse_html(html).iter()
        assert (
            [(element.tag, element.attrib) for element in elements],
            text_of(root),
        ) == (tags, "".join(texts))


def test_crawl_import_is_idempotent_and_reports_skip_reasons(store_of):
    def make_gradcracker_html(*paths):
        return "".join(
            f"<article wire:key=k><h2><a href='{path}'>Engineer</a></h2></article>"
            for path in paths
        )

    def make_albamon_html(*paths):
        return "".join(
            f"<li class=item><a class=tit href='{path}'>Cook</a><p class=corp>A</p></li>"
            for path in paths
        )

    page_rows = [
        page(
            1,
            "gradcracker",
            "list",
            "https://g.example/",
            make_gradcracker_html("", "/stored/", "/waiting", "/new", "/new"),
        ),
        page(
            2,
            "gradcracker",
            "detail",
            "https://g.example/new",
            "<div class=body-content>Build bridges.</div>",
        ),
        page(
            3,
            "albamon",
            "list",
            "https://g.example/",
            make_albamon_html("/stored", "/stored/", "/new", "/waiting"),
        ),
        page(
            4,
            "albamon",
            "list",
            "https://g.example/",
            make_albamon_html("/failed"),
            http_status=500,
        ),
    ]
    store = store_of(
        crawl_pages=page_rows, jobs=[job("a", job_url="https://g.example/stored")]
    )
    first_import = crawl.import_crawl(store, store.read(CRAWL_PAGES))
    results = [
        result for *_, result in values(first_import.cards, "page_id pos result")
    ]
    assert (
        results
        == "no_url known no_detail created repeated known created repeated created".split()
    )
    assert (first_import.created, first_import.skipped) == (
        {"albamon": 2, "gradcracker": 1},
        {"albamon": 2, "gradcracker": 4},
    )
    assert sum(crawl.import_crawl(store, store.read(CRAWL_PAGES)).created.values()) == 0
    assert values(store.read(JOBS), "job_url source job_description") == [
        ("https://g.example/new", "gradcracker", "Build bridges."),
        ("https://g.example/stored", "indeed", None),
        ("https://g.example/stored/", "albamon", None),
        ("https://g.example/waiting", "albamon", None),
    ]
