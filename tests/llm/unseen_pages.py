"""Held-out synthetic pages for evaluating the extractor, using markup from common publishing tools. Do not tune on them.

The main content is labeled the same way as in the training data.
"""

TIDES_TEXT = (
    "The harbour empties twice a day, and the boats settle into the mud as if they had never floated. "
    "Visitors who arrive at low water often ask where the sea has gone."
)
BREAD_TEXT = (
    "Mix the flour with the water and leave it for an hour before adding salt. The dough will look rough, "
    "but time does most of the work that kneading would otherwise do."
)
VOTE_TEXT = (
    "The council approved the plan on Tuesday by nine votes to four, after a debate that ran past midnight. "
    "Work is to begin in spring, provided that the money arrives."
)
CACHE_TEXT = "A cached value is kept until it has not been asked for in ten minutes, or until the process needs its memory."
COMMENT_TEXT = "I tried this last weekend and it worked a treat, although my kitchen is cold and it took much longer. Thanks!"
MAIN = 'data-label="main"'
OTHER = 'data-label="other"'

PAGES = [
    f"""<div id="page" class="hfeed site"><a class="skip-link screen-reader-text" href="#c">Skip to content</a>
    <header id="masthead"><p class="site-title"><a href="/">Crumbs</a></p><p class="site-description">Notes from a small
    kitchen</p></header><div id="primary"><article class="post-81 post type-post tag-sharing category-bread" {MAIN}>
    <header class="entry-header"><h1 class="entry-title">A patient loaf</h1></header><div class="entry-content">
    <p>{BREAD_TEXT}</p><h2 id="form-the-loaf">Form the loaf</h2><ul><li>500 g flour</li><li>350 g water</li></ul><p>{TIDES_TEXT}
    </p><div class="sharedaddy sd-sharing-enabled" {OTHER}><h3>Share this:</h3><a href="x">Mail</a></div></div>
    </article><div id="comments" class="comments-area"><h2>2 thoughts</h2><ol class="comment-list"><li><p>{COMMENT_TEXT}</p>
    </li><li><p>{COMMENT_TEXT}</p></li></ol></div></div><footer id="colophon">Proudly hand-made</footer></div>""",
    f"""<div class="css-1x2y"><div class="css-9a"><a href="a">News</a><a href="b">Sport</a><a href="c">Weather</a></div>
    </div><main><article><h1 {MAIN}>Bridge gets the go-ahead</h1><div class="css-77"><p {MAIN}>{VOTE_TEXT}</p><p {MAIN}>{TIDES_TEXT}
    </p><div id="dfp-ad-mid1" class="css-3"><p>Advertisement</p></div><p {MAIN}>{VOTE_TEXT}</p></div><section class="css-4">
    <h2>More on this story</h2><ul><li><a href="d">Ferry fares to rise again</a></li><li><a href="e">Tunnel plan
    dropped</a></li></ul></section></article></main><div role="contentinfo">© The Courier</div>""",
    f"""<div class="related" role="navigation"><ul><li><a href="i">index</a></li><li><a href="n">next</a></li></ul>
    </div><div class="document"><div class="bodywrapper"><div class="body" role="main" {MAIN}><section id="caching">
    <h1>Caching</h1><p>{CACHE_TEXT}</p><section id="search-order"><h2>Search order</h2><p>{CACHE_TEXT}</p><div class="highlight">
    <pre><span class="k">def</span> get(key): <span class="comment"># may block</span></pre></div>
    <div class="admonition note"><p class="admonition-title">Note</p><p>{CACHE_TEXT}</p></div></section></section></div></div>
    <div class="sphinxsidebar"><h3>Table of Contents</h3><ul><li><a href="c">Caching</a></li></ul></div></div>
    <div class="footer">© Copyright 2021. Last updated in May.</div>""",
    f"""<div id="kopf"><a href="/">Start</a> | <a href="k">Kontakt</a> | <a href="i">Impressum</a></div>
    <div id="inhalt"><div class="beitrag" {MAIN}><h1>Ebbe im Hafen</h1><p>{TIDES_TEXT}</p><p>{VOTE_TEXT}</p><p>{BREAD_TEXT}</p></div>
    <div class="leserbriefe"><h3>Leserbriefe</h3><div><b>Anna</b> schrieb am 3. Mai:<p>{COMMENT_TEXT}</p></div><div><b>Bert</b>
    schrieb am 4. Mai:<p>{COMMENT_TEXT}</p></div></div></div><div id="fuss">© 2019 Hafenblatt</div>""",
    f"""<div id="mw-head"><ul><li><a href="t">Talk</a></li><li><a href="e">Edit</a></li></ul></div><div id="content">
    <h1 id="firstHeading" {MAIN}>Mudflat</h1><div class="mw-parser-output" {MAIN}><p>A <b>mudflat</b> is a
    <a href="w">coastal wetland</a> that forms where <a href="t">tides</a> leave sediment. {TIDES_TEXT}</p>
    <div id="toc" class="toc" {OTHER}><ul><li><a href="1">1 Ecology</a></li><li><a href="2">2 Legal status</a></li></ul>
    </div><h2><span class="mw-headline" id="Legal_status">Legal status</span></h2><p>{VOTE_TEXT}</p></div></div>
    <div id="mw-panel"><ul><li><a href="m">Main page</a></li><li><a href="r">Random article</a></li></ul></div>""",
    f"""<div class="fixed inset-x-0 bottom-0"><p>We use cookies to count our visitors.</p><button>Fine</button></div>
    <nav class="flex gap-4"><a href="/">Home</a><a href="b">Blog</a></nav><div class="mx-auto max-w-2xl">
    <h1 class="text-3xl" {MAIN}>Waiting as a method</h1><div class="prose" {MAIN}><p>{BREAD_TEXT}</p><blockquote><p>{CACHE_TEXT}
    </p></blockquote><p>{TIDES_TEXT}</p></div><div class="mt-8 rounded border"><p>Get new posts by mail, about once a month.
    </p><form><input type="email"><button>Join</button></form></div></div>""",
]
