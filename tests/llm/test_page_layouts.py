"""Articles in ordinary layouts that the training pages don't have. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from spendlens.llm import page_text

RIVER = "The river rises in the hills and runs south for about ninety miles before it meets the sea."
SPRING = "Most visitors come in late spring, when the meadows are in flower and the paths are dry."
WINTER = "In winter the upper valley is often closed by snow, and the road is cleared only twice a week."
MILL = "A small museum in the old mill shows how wool was washed, spun and dyed here."

PAGES = {
    "table_layout": (
        f"""<html><body bgcolor="#ffffff"><table width="100%"><tr><td colspan="2"><a href="/">Home</a> | <a href="/map">Map</a> | <a href="/mail">Mail</a></td></tr>
<tr><td width="150"><a href="/1">Walks</a><br><a href="/2">Hotels</a><br><a href="/3">Trains</a></td><td><h1>The valley</h1><p>{RIVER}</p><p>{SPRING}</p></td></tr>
<tr><td colspan="2"><font size="1">&copy; 2003 Valley pages</font></td></tr></table></body></html>""",
        ["The valley", RIVER, SPRING],
    ),
    "docs": (
        f"""<html><body><div class="wrapper"><div class="toctree"><ul><li><a href="#a">Install</a></li><li><a href="#b">Usage</a></li><li><a href="#c">API</a></li></ul></div>
<div class="document"><h1>Usage</h1><p>Open a file and read its first line as shown here.</p><pre>with open(name) as f:
    line = f.readline()</pre><p>The file is closed when the block ends, also after an error.</p><h2>Options</h2><dl><dt>encoding</dt><dd>How bytes become text.</dd></dl></div></div>
<footer><p>Built with a generator.</p></footer></body></html>""",
        ["Usage", "Open a file and read its first line as shown here.", "with open(name) as f: line = f.readline()", "The file is closed when the block ends, also after an error.", "Options", "encoding", "How bytes become text."],
    ),
    "blog": (
        f"""<html><body><header><a href="/">My notes</a></header><div class="hentry"><h2>What to pack</h2><p>{WINTER}</p><p>So bring these things:</p><ul><li>Good boots</li><li>A warm coat</li><li>Tea</li></ul></div>
<aside><h3>Archive</h3><ul><li><a href="/05">May</a></li><li><a href="/06">June</a></li></ul></aside><footer>All rights reserved</footer></body></html>""",
        ["What to pack", WINTER, "So bring these things:", "Good boots", "A warm coat", "Tea"],
    ),
    "svg": (
        f"""<html><body><nav><a href="/">Home</a></nav><main><h1>Mills</h1><p>{MILL}</p><svg><svg><text>x</text></svg><text>Axis label</text></svg><p>{SPRING}</p></main></body></html>""",
        ["Mills", MILL, SPRING],
    ),
    "unnamed": (
        f"""<html><body><div><div><a href="/">Start</a> <a href="/a">About</a> <a href="/b">Press</a></div><div><div><h1>Valley walks</h1></div><div><div><p>{RIVER}</p></div><div><p>{SPRING}</p><p>{WINTER}</p></div></div></div><div>&copy; Walks Ltd</div></div></body></html>""",
        ["Valley walks", RIVER, SPRING, WINTER],
    ),
    "data_table": (
        f"""<html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/t">Tables</a></li></ul></nav><article><h1>Rainfall</h1><p>{WINTER}</p><table><tr><th>Month</th><th>Rain</th></tr><tr><td>May</td><td>41 mm</td></tr><tr><td>June</td><td>38 mm</td></tr></table><p>{MILL}</p></article><footer><a href="/i">Imprint</a></footer></body></html>""",
        ["Rainfall", WINTER, "Month", "Rain", "May", "41 mm", "June", "38 mm", MILL],
    ),
    "figure": (
        f"""<html><body><div id="top"><a href="/">News</a></div><div class="story-wrap"><h1>Mill reopens</h1><figure><img src="a.jpg"><figcaption>The mill in May.</figcaption></figure><p>{MILL}</p><blockquote><p>{SPRING}</p></blockquote><ol><li>Buy a ticket.</li><li>Walk up the hill.</li></ol></div><div class="newsletter"><form><label>Mail</label><input></form></div></body></html>""",
        ["Mill reopens", "The mill in May.", MILL, SPRING, "Buy a ticket.", "Walk up the hill."],
    ),
    "encyclopedia": (
        f"""<html><body><div id="mw-head"><a href="/">Main page</a> <a href="/r">Random</a></div><div class="body-content"><h1>Valley</h1>
<div class="parser-output"><p>{RIVER} It has <a href="/m">a mill</a> and <a href="/b">two bridges</a>.</p><h2>Climate</h2><p>{WINTER}</p>
<ul><li>May is mild.</li><li>July is dry.</li><li>October is wet.</li></ul></div></div><footer><ul><li><a href="/p">Privacy</a></li></ul></footer></body></html>""",
        ["Valley", f"{RIVER} It has a mill and two bridges.", "Climate", WINTER, "May is mild.", "July is dry.", "October is wet."],
    ),
    "divisions": (
        f"""<html><body><div class="menu"><a href="/">Home</a></div><div class="c-1"><h1>News from the mill</h1><div>{MILL}</div><div>{SPRING}</div>
<div>{WINTER}</div></div><div class="sidebar"><h4>More</h4><a href="/x">Old news</a></div></body></html>""",
        ["News from the mill", MILL, SPRING, WINTER],
    ),
    "sections": (
        f"""<html><body><div><a href="/">Trips</a></div><section><h2>Day one</h2><span>{SPRING}</span><section><h3>Lunch</h3><p>{MILL}</p></section>
<section><h3>Evening</h3><p>{RIVER}</p><p>{WINTER}</p></section></section><div class="footer-links"><a href="/t">Terms</a></div></body></html>""",
        ["Day one", SPRING, "Lunch", MILL, "Evening", RIVER, WINTER],
    ),
}


@pytest.mark.parametrize("layout", PAGES)
def test_every_block_is_kept(spark, layout):
    html, blocks = PAGES[layout]
    assert page_text.main_texts([html], page_text.fit(spark))[0].split("\n\n") == blocks
