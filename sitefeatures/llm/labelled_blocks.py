"""Labelled page blocks that the main-text classifier learns from.

Each page is a list of (markup, 1 for main text or 0 for anything else); every piece of
markup holds exactly one text block. The pages are made up.
"""

PAGES = (
    [("<head><title>River bridge</title></head><body><nav><ul><li><a href='/'>Home</a></li>", 0),
     ("<li><a href='/news'>News</a></li></ul></nav>", 0),
     ("<div class='ad'>Two lamps for the price of one, this week only. Come and see.</div>", 0),
     ("<article><h1>River bridge opens again</h1>", 1),
     ("<p>The old bridge over the river opened to walkers on Monday after two years of work.</p>", 1),
     ("<p>Rain.</p>", 1),
     ("<p>Crews replaced <a href='/beams'>forty beams</a> and painted the rails.</p>", 1),
     ("<p>It will carry cars from spring.</p></article>", 1),
     ("<footer>&copy; The Valley Paper. All rights reserved by the owners of this page.</footer>", 0)],
    [("<div class='cookie-notice'>We use cookies to remember your choices on this site.</div>", 0),
     ("<header><a href='/'>Garden Letters</a></header>", 0),
     ("<main><h2>Pruning in winter</h2>", 1),
     ("<p>Cut apple trees on a dry day while they rest, and keep the blade clean.</p>", 1),
     ("<ul><li>Start low.</li>", 1),
     ("<li>Step back often.</li></ul>", 1),
     ("<form><label>Your mail for our weekly letter</label></form>", 0),
     ("<p>Leave the long shoots of the year on young trees.</p>", 1),
     ("<div id='comments'><p>I did this last year and it worked very well for all my trees.</p>", 0),
     ("<p>Thanks!</p></div></main>", 0),
     ("<aside><h3>Most read</h3>", 0),
     ("<a href='/1'>Ten herbs for shade</a></aside>", 0)],
    [("<body><div><a href='/a'>Start</a> <a href='/b'>Archive</a> <a href='/c'>About</a></div>", 0),
     ("<p>The night train left the coast at nine and crossed the plain before the moon rose.</p>", 1),
     ("<p>Nobody in our carriage slept, because the window would not close and the wind sang.</p>", 1),
     ("<p>At dawn we saw the first hills, blue and very small, and someone began to make tea.</p>", 1),
     ("<p><a href='/next'>Next chapter</a></p>", 0),
     ("<p><a href='/terms'>Terms</a> <a href='/contact'>Contact</a></p>", 0)],
    [("<div class='sidebar'><p>Opening hours of the museum are ten to six on all days but Monday.</p></div>", 0),
     ("<article><p>Potters of the valley mixed ash into their clay, which made thin walls hard.</p>", 1),
     ("<p><a href='/kiln'>Kilns</a> stood on slopes.</p>", 1),
     ("<p>Few survive.</p>", 1),
     ("<section class='related'><a href='/glass'>Glass of the north</a></section></article>", 0),
     ("<nav><a href='/2'>2</a></nav>", 0),
     ("<footer><p>Printed with the help of the friends of the museum and the town council.</p></footer>", 0)],
    [("<div class='site has-sidebar'><form id='page-form'><nav><a href='/'>Harbour Notes</a></nav>", 0),
     ("<div class='layout sidebar-right'><article class='post category-search comments-open'><h1>Boats</h1>", 1),
     ("<p>Three boats came home before the storm, and their crews slept in the old net store.</p>", 1),
     ("<p>By morning the harbour wall had lost two stones and gained a great deal of weed.</p></article>", 1),
     ("<section class='comments-area'><article class='comment'><p>My uncle was on one of these boats.</p></article>", 0),
     ("<article><p>Mine too, and he still tells of it.</p></article></section></div>", 0),
     ("<div class='sidebar'><p>Tide tables are sold at the kiosk by the slip.</p></div></form></div>", 0)],
    [("<div class='bar'><p>This page keeps small files on your device to count its visitors each day.</p></div>", 0),
     ("<article><h1>Salt road</h1>", 1),
     ("<p>Carts left the pans before dawn and reached the market town when the bells rang noon.</p>", 1),
     ("<p><a href='/map'>A map drawn by the last of the carters shows every well and every inn on the way</a></p>", 1),
     ("<p><a href='/wells'>The wells were dug by hand</a></p>", 1),
     ("<p>Most of the inns are barns today.</p></article>", 1),
     ("<div id='talk'><p>My family kept one of these inns until the railway came through the valley.</p>", 0),
     ("<p>So did ours, two miles further on, and we still have the sign above the door.</p></div>", 0)],
)
