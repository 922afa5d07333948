"""Small labelled web pages that the main-text model learns from.

Elements with the attribute ``main="1"`` hold main text and those with ``main="0"`` don't; elements
below take over their parent's label. The wording is filler, made up by rule: ``{3}`` stands for a
sentence of three words, ``{40}`` for a paragraph of forty.
"""

from __future__ import annotations

import random
import re

_HEAD = "<!DOCTYPE html><html><head><title>{5}</title><style>a{{}}</style></head>"

LAYOUTS = (
    _HEAD + '<body><nav><ul><li><a>{1}</a></li><li><a>{1}</a></li><li><a>{2}</a></li></ul></nav><div class="ad">{8}</div>'
    '<article main="1"><h1>{7}</h1><p>{30}</p><p>{4}</p><p>{60}</p></article><footer>{9}</footer></body></html>',
    _HEAD + '<body><header><a>{2}</a><p>{4}</p></header><main main="1"><h1>{6}</h1><p>{45}</p><h2>{3}</h2><p>{20}</p><ul><li>{9}</li><li>{12}</li></ul>'
    '<div class="share" main="0"><a>{1}</a> <a>{1}</a></div></main><aside><h2>{2}</h2><p>{14}</p></aside><footer><p>{12}</p></footer></body></html>',
    _HEAD + '<body><div id="menu"><a>{1}</a> <a>{1}</a> <a>{1}</a></div><div id="content"><div class="article post" main="1"><h1>{5}</h1><p>{50}</p>'
    '<blockquote><p>{18}</p></blockquote><p>{35}</p></div><div id="comments" class="comments"><h3>{1}</h3><div class="comment"><p>{25}</p></div>'
    '<div class="comment"><p>{40}</p></div></div></div><div id="footer">{8}</div></body></html>',
    _HEAD + '<body><div class="cookie notice"><p>{20}</p><button>{1}</button></div><div class="header">{3}</div><div class="article" main="1"><h1>{8}</h1>'
    '<p>{15}</p><table><tr><th>{1}</th><th>{1}</th></tr><tr><td>{2}</td><td>{3}</td></tr></table><p>{55}</p></div><div class="sidebar"><p>{16}</p><ul><li><a>{3}</a></li>'
    '<li><a>{4}</a></li></ul></div></body></html>',
    _HEAD + '<body><nav><a>{1}</a><a>{2}</a></nav><article main="1"><header><h1>{6}</h1></header><p>{3}</p><p>{80}</p><p>{25}</p>'
    '<section class="comments" main="0"><h2>{1}</h2><p>{30}</p><p>{12}</p></section></article><aside class="related"><a>{5}</a><a>{6}</a></aside><footer><a>{1}</a> {6}</footer></body></html>',
    _HEAD + '<body><div class="banner promo">{10}</div><div class="entry-content" main="1"><p>{70}</p><pre>{12}</pre><p>{22}</p><div class="advert" main="0">{9}</div><p>{33}</p></div>'
    '<form><label>{2}</label><p>{6}</p></form><div class="newsletter subscribe"><h3>{4}</h3><p>{15}</p></div></body></html>',
    _HEAD + '<body><ul class="breadcrumb"><li><a>{1}</a></li><li><a>{1}</a></li></ul><div main="1"><h1>{4}</h1><div>{40}</div><div>{65}</div></div><div class="footer copyright"><p>{7}</p></div></body></html>',
    _HEAD + '<body><nav role="navigation"><ul><li><a>{1}</a></li></ul></nav><article main="1"><h1>{9}</h1><p>{5}</p></article><div class="ad">{25}</div><footer>{15}</footer></body></html>',
    _HEAD + '<body main="1"><h1>{5}</h1><p>{35}</p><p>{28}</p></body></html>',
    _HEAD + '<body><nav><a>{1}</a><a>{1}</a></nav><article main="1"><h1>{4}</h1><p>{60}</p>' + "<p>{2}</p>" * 12 + "</article><footer>{10}</footer></body></html>",
    _HEAD + '<body><div class="top">{3}</div><div class="text" main="1">' + "<p>{4}</p><p>{9}</p>" * 5 + '</div><div class="social"><a>{1}</a></div></body></html>',
    _HEAD + '<body><div class="navbar"><a>{1}</a><a>{1}</a></div><article main="1"><h1>{6}</h1><div class="cookie alert" main="0">{14}</div><p>{50}</p><p>{8}</p>'
    '<ul><li><a>{3}</a></li><li><a>{5}</a></li><li><a>{4}</a></li></ul><p>{30}</p></article><ol class="commentlist"><li class="comment"><p>{28}</p></li><li><p>{9}</p></li></ol><footer>{6}</footer></body></html>',
    _HEAD + '<body><div id="page"><div class="post-body" main="1"><h1>{5}</h1><p>{44}</p><div class="sponsored-content" main="0"><p>{16}</p></div><p>{26}</p><ol><li>{8}</li><li>{14}</li></ol>'
    '<div class="cookies disclaimer notice" main="0"><p>{18}</p></div></div><div class="author-bio"><p>{20}</p></div><div class="widget"><h3>{2}</h3><ul><li><a>{3}</a></li></ul></div></div></body></html>',
    _HEAD + '<body><section class="article-text" main="1"><h2>{6}</h2><p>{38}</p><h3>{3}</h3><ul><li><a>{4}</a></li><li><a>{6}</a></li></ul><p>{52}</p></section><section id="respond"><h3>{3}</h3><p>{12}</p></section>'
    '<ul class="comment-list"><li><p>{35}</p></li><li><p>{22}</p></li></ul><div class="cookie-popup">{20}</div><div class="pagination"><a>{1}</a><a>{1}</a></div></body></html>',
)

_WORDS = "time river stone letter garden winter engine market paper silver window music doctor island number story".split()


def labelled_pages(seed: int = 5) -> list[str]:
    """All layouts, three times each, with different wording."""
    chance = random.Random(seed)

    def sentence(size: re.Match) -> str:
        return (" ".join(chance.choice(_WORDS) for _ in range(int(size[1]))) + ".").capitalize()

    return [re.sub(r"\{(\d+)\}", sentence, page).replace("{{}}", "{}") for page in LAYOUTS * 3]
