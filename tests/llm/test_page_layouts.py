"""Main texts of pages of several layouts. All pages are made up for the tests."""

from fiscal_lens.llm import html_text


def page_text(source):
    return html_text.main_text(html_text.read_page(source), None)


def test_reader_comments_longer_than_the_article_go():
    chat = "<p>I read this twice and still do not agree with a word of it.</p>" * 9
    for name in ("comments", "comments-section", "post-comments", "comment-list"):
        assert page_text(f'<body><article><h1>Title</h1><p>Short text.</p></article><div class="{name}">{chat}</div></body>') == "Title Short text."
        assert page_text(f'<body><form><div class="post"><p>Short text.</p></div><div class="{name}">{chat}</div></form></body>') == "Short text."
    inner = f'<article><p>Short text.</p><article class="comment-body">{chat}</article><div class="comment-body">{chat}</div></article>'
    assert page_text(f"<body>{inner}</body>") == "Short text."
    # A page of nothing else keeps them.
    assert page_text('<body><article class="comment">All of it.</article></body>') == "All of it."


def test_side_matter_with_compound_names_goes():
    side = '<div class="ad-slot">Buy!</div><div class="sidebar-left">Archive of all posts</div><div id="site_footer">End</div>'
    assert page_text(f'<body><div class="has-sidebar"><p>The text of the page itself.</p>{side}</div></body>') == "The text of the page itself."
    assert page_text(f'<body><div class="comments-open"><p>The text of the page itself.</p>{side}</div></body>') == "The text of the page itself."


def test_the_title_in_the_header_of_an_article_stays():
    head = '<header><h1>A <em>fine</em> title</h1><p>By someone, 3 minutes</p></header>'
    assert page_text(f"<body><header><h1>Site</h1></header><article>{head}<p>Text.</p></article></body>") == "A fine title Text."


def test_texts_that_repeat_on_a_host_do_not_widen_the_container(spark):
    def page(k):
        return f'<body><p>Welcome, guest, to our pages</p><div class="post p{k}"><p>Post {k} tells.</p><p>It ends {k}.</p></div><p>Copyright notice</p></body>'

    rows = [(f"http://a.example/{k}", page(k), "kept", k) for k in range(6)]
    rows += [("http://a.example/odd", "<body><div><p>Another layout.</p></div><p>Copyright notice</p></body>", None, 6), (None, None, None, 7)]
    pages = spark.createDataFrame(rows, "url string, html string, _path string, row_id long")
    got = html_text.extract_main_text(pages)
    assert got.columns == ["url", "html", "_path", "row_id", "text"]
    texts = {r.row_id: (r._path, r.text) for r in got.collect()}
    assert texts == {k: ("kept", f"Post {k} tells. It ends {k}.") for k in range(6)} | {6: (None, "Another layout."), 7: (None, "")}
    assert html_text.extract_main_text(pages.where("false")).collect() == []
