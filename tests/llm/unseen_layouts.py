"""Page templates modelled on common site generators, held out from feature design and training data.

All templates are synthetic test data. The article placeholders are {title}, {one}, {two} and {three}; the boilerplate
placeholders are {links}, {blurb} and {talk} (reader comments).
"""

UNSEEN_LAYOUTS = {
    "blog theme": """<a class="skip-link screen-reader-text" href="#c">Skip</a><header id="masthead"><p>{blurb}</p>
        <nav id="site-navigation"><ul>{links}</ul></nav></header><div id="primary"><main id="main">
        <article class="post type-post hentry category-social-media tag-search"><header class="entry-header">
        <h1 class="entry-title">{title}</h1></header><div class="entry-content"><p>{one}<p>{two}<p>{three}</div>
        </article><div id="comments" class="comments-area">{talk}</div></main></div>
        <div id="secondary" class="widget-area"><ul>{links}</ul></div><footer id="colophon">{blurb}</footer>""",
    "manual": """<div class="related" role="navigation"><ul>{links}</ul></div><div class="documentwrapper">
        <div class="body" role="main"><section id="depth-first-search"><h1>{title}</h1><p>{one}</p>
        <section id="side-effects"><p>{two}</p></section><section id="normal-form"><p>{three}</p></section></section>
        </div></div><div class="docsidebar"><ul>{links}</ul></div><div class="footer">{blurb}</div>""",
    "wiki": """<div id="wk-head"><ul>{links}</ul></div><div id="content"><h1 id="firstHeading">{title}</h1>
        <div id="bodyContent"><div class="wk-parser-output"><p>{one}</p><div id="toc"><ul>{links}</ul></div><p>{two}</p>
        <p>{three}</p><div role="navigation" class="navbox"><ul>{links}</ul></div></div></div></div>
        <div id="wk-panel"><ul>{links}</ul></div><div id="footer"><ul><li>{blurb}</ul></div>""",
    "utility classes": """<div class="sticky top-0 z-10"><ul class="flex gap-4">{links}</ul></div>
        <main class="mx-auto overflow-x-hidden"><h1 class="text-3xl">{title}</h1><div class="prose select-text">
        <p class="border-bottom">{one}</p><p>{two}</p><p>{three}</p></div></main>
        <div class="fixed bottom-0"><p>We use cookies. {blurb}</p><button>OK</button></div>""",
    "block modifiers": """<div class="c-masthead"><ul class="c-masthead__nav">{links}</ul></div><div class="l-grid">
        <article class="c-story"><h1 class="c-story__headline">{title}</h1><p class="c-story__lede">{one}</p>
        <div class="c-ad c-ad--leaderboard">Advertisement</div><div class="c-story__body"><p>{two}</p><p>{three}</p>
        </div></article><div class="c-most-popular"><ol>{links}</ol></div></div><div class="c-footer">{blurb}</div>""",
    "hashed names": """<div class="Header_root__x1F9a"><ul>{links}</ul></div><div class="Layout_grid__9kQ">
        <div class="Post_body__a7Zk"><h1>{title}</h1><p>{one}</p><p>{two}</p><p>{three}</p></div>
        <div class="Comments_list__Qw2">{talk}</div></div><div class="Footer_root__77b"><p>{blurb}</p></div>""",
    "grid framework": """<nav class="navbar navbar-expand"><ul>{links}</ul></nav><div class="container">
        <div class="alert alert-info">{blurb}</div><div class="row"><div class="col-md-8"><h1>{title}</h1>
        <p class="lead">{one}</p><p>{two}</p><p>{three}</p></div><div class="col-md-4"><div class="card"><h5>Topics</h5>
        <ul>{links}</ul></div></div></div></div><footer class="py-5">{blurb}</footer>""",
    "roles": """<div role="banner"><h1>Site</h1>{blurb}</div><div role="navigation"><ul>{links}</ul></div>
        <div role="main"><h2>{title}</h2><div>{one}</div><div>{two}</div><div>{three}</div></div>
        <div role="complementary"><p>{blurb}</p></div><div role="contentinfo">{blurb}</div>""",
    "news": """<header><ul>{links}</ul></header><div id="div-gpt-ad-123">{blurb}</div><article><h1>{title}</h1>
        <div class="share-tools"><ul>{links}</ul></div><div itemprop="articleBody"><p>{one}</p>
        <div class="newsletter-signup"><p>{blurb}</p><input></div><blockquote>{two}</blockquote><p>{three}</p></div>
        </article><section class="recommended-reading"><ul>{links}</ul></section><footer>{blurb}</footer>""",
    "German names": """<div id="kopf"><ul>{links}</ul></div><div id="inhalt"><h1>{title}</h1><p>{one}</p><p>{two}</p>
        <p>{three}</p></div><div id="randspalte"><ul>{links}</ul></div><div id="fuss">&copy; 2021 {blurb}</div>""",
    "authority": """<div class="gov-cookie-banner"><p>{blurb}</p></div><header><ul>{links}</ul></header><main>
        <div class="gov-breadcrumbs"><ol>{links}</ol></div><h1>{title}</h1><div class="gov-speak"><p>{one}</p>
        <ul><li>{two}</li><li>{three}</li></ul></div></main><div class="gov-feedback"><p>{blurb}</p></div>""",
    "journal": """<header><ul>{links}</ul></header><article><h1>{title}</h1><section id="abstract"><p>{one}</p>
        </section><section id="dose-response"><p>{two}</p></section><section id="results-and-discussion"><p>{three}</p>
        </section></article><aside><ul>{links}</ul></aside><footer>{blurb}</footer>""",
    "nested tables": """<center><table><tr><td colspan=2><a href=/>Home</a></td></tr><tr><td><ul>{links}</ul></td><td>
        <table><tr><td><h2>{title}</h2><font>{one}<br><br>{two}<br><br>{three}</font></td></tr></table></td></tr>
        </table><p>Copyright 1999 Someone</p></center>""",
    "thread below": """<nav><ul>{links}</ul></nav><main><div class="single"><h1>{title}</h1><p>{one}</p><pre>{two}</pre>
        <p>{three}</p></div><div id="vendorname_thread"><h2>12 replies</h2>{talk}</div></main>""",
    "overlays": """<div id="app"><dialog open><p>{blurb}</p></dialog><div class="drawer"><ul>{links}</ul></div>
        <div class="view"><div class="hero"><h1>{title}</h1></div><div class="markdown-body"><p>{one}</p><p>{two}</p>
        <p>{three}</p></div></div><div id="vendor-consent-sdk"><p>{blurb}</p><button>Accept</button></div></div>""",
    "sidebar first": """<div id="leftnav"><ul>{links}</ul></div><div id="about-sidebar"><h3>About</h3><p>{blurb}</p>
        </div><div id="centre"><h1>{title}</h1><p>{one}</p><p>{two}</p><p>{three}</p>
        <div class="prev-next"><a href=p>Previous</a> <a href=n>Next</a></div></div>""",
}
