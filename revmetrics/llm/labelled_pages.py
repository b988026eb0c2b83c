"""Labelled pages that the page model learns from.

All pages are invented. ``data-main="1"`` marks an element, and everything in
it, as main text; ``data-main="0"`` takes an inner element out again. The text
stands for what such places usually hold: sentences in articles, a few words
in menus.
"""

S = ("The council met on Tuesday to discuss the new bridge, which has been planned for years. "
     "Work could begin in spring, the mayor said, if the money is approved. ")
T = "More was not known at first."
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>Sport</a></li></ul>"
FORM = "<form class='search'><label>Search</label><input><button>Go</button></form>"

PAGES = (
    f"""<html><body><header class='site-header'><h1>Daily Paper</h1><p>News since 1900</p></header><nav>{MENU}</nav>
    <div class='ad'>Buy shoes today.</div><article data-main='1'><h1>New bridge planned</h1><p>{S}</p><p>{T}</p><p>{S}{S}</p>
    <aside data-main='0'><h3>Related</h3>{MENU}</aside><p>Soon.</p><blockquote><p>{S}</p></blockquote></article>
    <footer><p>Copyright Daily Paper. All rights reserved.</p></footer></body></html>""",
    f"""<html><body><div id='top-menu' class='menu navigation'>{MENU}</div><div class='cookie-notice banner'><p>We use cookies
    to improve this site. Read our policy.</p><button>Accept</button></div><div id='wrapper'><div class='post-content' data-main='1'>
    <h2>New bridge</h2><p>{S}</p><ul><li>{S}</li><li>{T}</li></ul><p>{T}</p><div class='share social' data-main='0'><a>Share</a></div></div>
    <div id='sidebar' class='widget'><h3>Popular</h3>{MENU}<p>Subscribe to our letter for more news every week.</p></div></div>
    <div id='comments' class='comment-list'><h3>Comments</h3><div class='comment'><p>{S}</p></div><div class='comment'><p>I agree!</p></div>
    <form class='comment-form'><textarea></textarea></form></div><div id='footer' class='copyright'>Contact, imprint.</div></body></html>""",
    f"""<html><body><nav class='breadcrumb'><a>Home</a> <a>Science</a></nav><main data-main='1'><h1>Stars</h1><p>{S}{S}{S}</p><h2>Why</h2><p>{S}</p>
    <table><tr><th>Year</th><td>1999</td></tr><tr><th>Mass</th><td>Two suns</td></tr></table><pre>a = b</pre><p>{T}</p>
    <section class='comments' data-main='0'><h2>Reader comments</h2><p>{S}</p><p>{S}</p></section></main>
    <aside class='sidebar'><p>{S}</p>{MENU}</aside><footer>{MENU}<p>{T}</p></footer></body></html>""",
    f"""<html><body>{FORM}<div class='header'><div class='logo'>Paper</div>{MENU}</div><div class='advert sponsored promo'><p>{S}</p></div>
    <div id='main'><div class='article-body entry text' data-main='1'><p>{S}</p><p>{S}</p><p>{T}</p><figure><figcaption>The old bridge.</figcaption></figure>
    <div class='ad ads advertisement' data-main='0'>Cheap flights, book now.</div><p>{S}</p></div></div>
    <div class='related recommended'><h3>Read next</h3>{MENU}</div><div class='newsletter signup'><p>{S}</p>{FORM}</div>
    <div class='footer'><p>{S}</p></div></body></html>""",
    f"""<html><body data-main='1'><h1>My page</h1><p>{S}</p><p>{S}{S}</p><p>{T}</p><h2>More</h2><p>{S}</p></body></html>""",
    f"""<html><body><div role='navigation'>{MENU}</div><div role='main' class='content page' data-main='1'><h1>Guide</h1><div><p>{S}</p></div><div>{S}{S}</div>
    <div>{T}</div><dl><dt>Bridge</dt><dd>{S}</dd></dl></div><div role='complementary'>{MENU}<p>{T}</p></div>
    <div class='popup modal overlay'><p>Sign in to read on.</p>{FORM}</div><div role='contentinfo'>Terms, privacy.</div></body></html>""",
    f"""<html><body><header><nav>{MENU}</nav></header><section class='alert notice warning'><p>This site will be closed on Sunday. {T}</p></section>
    <section data-main='1'><article><header><h1>Title</h1></header><p>{S}</p><section><h2>Part</h2><p>{S}</p><p>{T}</p></section>
    <footer data-main='0'><p>Filed under news. {T}</p></footer></article></section><div class='ad'>{S}</div><div class='ad'>{T}</div>
    <footer>{S}</footer><footer>{T}</footer></body></html>""",
    f"""<html><body><nav>{MENU}</nav><div class='ad'>{T}</div><article data-main='1'><h1>{T}</h1><p>{T}</p></article><footer>{T}</footer></body></html>""",
    f"""<html><body><nav>{MENU}</nav><div class='ad'>{S}</div><article data-main='1'><h1>Title</h1><p>Yes.</p><p>{S}</p><ol><li>One.</li><li>{S}</li></ol>
    <form data-main='0'><p>Vote now.</p></form></article><footer>{S}</footer></body></html>""",
)
