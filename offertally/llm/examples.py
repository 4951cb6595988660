"""Small labelled tables that the text models are trained on.  All of it is made up."""

from __future__ import annotations

# Sentences with invented personal data.  A stretch in double brackets is marked
# with its kind: [[kind:text]].
PERSONAL_DATA = """
Write to [[email:anna.meyer@mail.example.org]] before noon.
The address is [[email:j_doe+news@sub.example.com]], not the old one.
Contact: [[email:info@shop.example.net]]
Ask [[email:maria (at) example (dot) org]] for the key to the room.
Mail [[email:paul at example dot com]] if the door is shut.
Send the form to [[email:li.wei [at] example [dot] net]] today.
Write [[email:olga at mail dot example dot org]] for a list.
Questions go to [[email:tom (at) example (dot) com]] only.
She looked at the dot on the wall and sat at home.
Meet me at noon at the gate, dot or no dot.
The server at [[ip:203.0.113.45]] went down twice.
Block [[ip:198.51.100.7]] and [[ip:192.0.2.250]], please.
Requests from [[ip:10.0.0.12]] are fine.
Version 4.0. of the licence replaces 2.0. and 3. in full.
Release 1.12.3 fixes 7 faults.
The card [[card:4111 1111 1111 1111]] was charged.
Pay with [[card:5500-0000-0000-0004]] or in cash.
Number [[card:4012888888881881]] has run out.
Card on file: [[card:3782 822463 10005]]
Call [[phone:+1 (202) 555-0143]] after six.
Phone [[phone:+44 20 7946 0958]] for the desk.
My number is [[phone:(202) 555-0170]] at work.
Ring [[phone:202-555-0119]] or knock.
Fax: [[phone:+49 30 901820]]
Reach us on [[phone:+33 1 99 00 12 34]] or [[email:bureau@example.fr]]
Call [[phone:212.555.0147]] or [[phone:212-555-0148]] any day.
Numbers: [[phone:(415) 555-0132]] [[phone:(415) 555-0133]]
Her phone is [[phone:617.555.0166]] now.
Try [[phone:312-555-0101]] [[phone:312-555-0102]] after lunch.
Mobile [[phone:0171 555 0123]] or office [[phone:030 5550 1234]]
Write to [[email:ann at example dot com]] and to bob at the desk.
You can reach [[email:carl at mail dot com]] all week.
Mail to [[email:EVA (AT) EXAMPLE (DOT) ORG]] please.
My address: [[email:ivan dot petrov at example dot org]]
Send it to [[email:mia [at] web [dot] de]] or call.
Please ask [[email:rosa at mill dot net]] for it.
Contact [[email:hugo at docs dot example dot com]] or wait.
[[email:lena dot fox at example dot org]] has the list.
Talk to [[email:PETER AT EXAMPLE DOT NET]] first.
Our baker [[email:otto at desk dot mail dot org]] is back.
The form goes to [[email:ines dot roy at town dot org]] at once.
They met at this dot on the map and at that dot too.
He stood at the dot at the end of line 5 at noon.
The total is 1.250.300 coins and 4.500.000 more.
Dates: 12.05.2021 and 03.11.2020, pages 212.5 to 230.1.
In 2019 the town had 41 250 people and 12 schools.
The price rose from 250 to 300 within 14 days.
Lines 120-140 and pages 33-35 were cut.
It cost 1,200.50 in May and 999 in June.
token = "0f3a9c27d1e84b65a7c90d12ef3456ab78cd90ef"
Order 100200300 left the store on 12/05/2021.
The match ended 3-2 after 90 minutes.
Section 4.2.1 applies (see 4.2.2 and 5).
On 2020-01-31 at 10:45 the train left.
und die der das von zu mit auf für ist im dem nicht
la de que el en y los se del las por un para con
les des est dans pour une sur avec pas plus par au
THE!! AND!! OF!! THEN!! ANOTHER!!
une%%% de### les*** que&&& dans$$$ pour%%%
first | second | third | fourth | fifth
"""

# Invented pages.  Text between the signs « and » is the main text, all else is not.
# From the seventh on, no class or id tells which is which.
PAGES = """
<html><head><title>River trail opens</title></head><body>
<header><a href="/">Daily Gull</a> <a href="/in">Sign in</a></header>
<nav><ul><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li><li><a href="/shop">Shop</a></li></ul></nav>
<div class="ad">New boots for every path, now at half the price.</div>
<article><h1>«River trail opens after two years of work, with new lamps, nine benches and a bridge for all»</h1><p>«The new trail along the river opened on Saturday after two years of work, and the first walkers came before dawn.»</p>
<p>«Rain held off.»</p><p>«More benches will follow in spring, said the mayor, who had <a href="/m">promised them</a> last year to the clubs of the valley.»</p>
<aside class="related"><h3>Related</h3><ul><li><a href="/a">Bridge closed for repairs all summer long</a></li><li><a href="/b">Clubs ask for more light</a></li></ul></aside>
<p>«The trail is open all day.»</p></article>
<section id="comments"><h2>Comments</h2><p>Great news, I walked it with my dog and we both loved every minute of it, thank you all so much for the work.</p><p>Too much mud.</p></section>
<div class="cookie-notice">We use cookies to make this site work. <button>Fine</button></div>
<footer>&copy; Daily Gull. All rights reserved. No part may be copied without leave.</footer></body></html>
=====
<html><body><div id="menu"><a href="1">Start</a> | <a href="2">Recipes</a> | <a href="3">About</a></div>
<div id="content"><h2>«Bean soup»</h2><div>«Soak the beans overnight in cold water and change the water once before you go to bed.»</div>
<ul><li>«Two cups of beans»</li><li>«One onion»</li><li>«Salt»</li></ul>
<div>«Cook it all on a low flame for two hours, stir now and then, and add salt only at the very end of it.»</div></div>
<div class="sidebar"><h4>Popular</h4><p><a href="4">Apple cake</a></p><p><a href="5">Rye bread in one hour without any yeast or salt at all</a></p><p><a href="8">What to do with nine pounds of ripe plums in August</a></p><p>Join over nine thousand cooks who get our letter each week.</p></div>
<form><label>Your mail</label><input><button>Join</button></form>
<div class="footer"><p>Made by people who like to eat.</p><a href="6">Imprint</a></div></body></html>
=====
<html><body><p><a href="x">Home</a> <a href="y">Archive</a> <a href="z">Tags</a></p>
<h1>«On keeping bees»</h1><p>«My first hive came from a neighbour who had grown too old to lift the boxes, and he taught me to move slowly.»</p>
<p>«Slowness is most of it.»</p><blockquote>«Bees forgive a clumsy hand but never a hasty one, he used to say when I dropped a frame.»</blockquote>
<p>«In the second year I lost them all to the cold, and learnt to leave them more of their own honey for the winter.»</p>
<p><a href="p">Older post</a> <a href="n">Newer post</a></p><p><a href="t">Terms</a> <a href="c">Contact</a></p></body></html>
=====
<html><body><nav><a href="/u">Up</a></nav><div class="banner advert"><p>Fly south this winter with fares from nine coins, book before Sunday and bring a friend for free on the way back.</p></div>
<main><h1>«Short note»</h1><p>«Closed on Monday.»</p></main>
<div class="comment"><p>When do you open again? I came all the way from the coast and stood before a locked door in the rain.</p></div>
<footer><p>Shop of the old harbour, second door on the left, ring twice and wait for the bell to answer before you enter.</p></footer></body></html>
=====
<html><body><div class="topbar"><p>Notice: this page moved last week, please change your bookmarks to the new address at your leisure.</p></div>
<div class="post-body"><p>«Glass is not a slow liquid, though many old windows are thicker at the foot, since panes were made uneven and set that way.»</p>
<h3>«Where the story comes from»</h3><p>«Nobody knows for sure.»</p><pre>«flow = 0»</pre></div>
<div class="share"><a href="#">Share</a><a href="#">Print</a></div><div class="promo">Get the book of glass for your shelf today.</div></body></html>
=====
<html class="has-header"><body class="right-sidebar search-page"><nav><a href="/">Top</a> <a href="/all">All notes</a></nav>
<article class="post tag-popular-culture"><header class="entry-header"><h1 id="search"><a href="/list">«How to find a word in a long list»</a></h1></header>
<p>«A list in order can be halved again and again, so that twenty looks are enough for a million words.»</p>
<section id="search-algorithms"><h2 id="popular-culture">«Two ways to look»</h2><p>«Start in the middle, and go left or right from there.»</p>
<p>«See also <a href="/h">halving of ordered lists</a>, <a href="/t">search trees</a> and <a href="/g">guessing games</a>.»</p></section>
<section id="related"><h2>«Kindred tasks»</h2><p>«Sorting comes first, since a list without order must be read from end to end.»</p></section></article>
<section id="comments"><p>I tried this with my stamps and found the blue one at the sixth look, which pleased my aunt.</p></section>
<div class="right-sidebar"><p>The author lives by the sea and sorts shells by size on long evenings.</p></div></body></html>
=====
<html><body><div class="css-1x9a"><div>We use cookies to count our readers. <a href="/k">Learn more</a></div></div>
<div class="css-22b"><div><a href="/">Front page</a></div><div><a href="/w">World</a></div><div><a href="/l">Local</a></div></div>
<article class="css-7q"><h1>«Ferry stays in port»</h1><div>«The night ferry did not sail on Tuesday, since the wind had turned to the north and the harbour master would not let her go.»</div>
<div>«Some forty guests slept on board.»</div><div>«They were given soup and blankets, and the cook played the fiddle until long after midnight, as two of them told us.»</div>
<div>«The next crossing is planned for Thursday morning, if the sea has calmed down enough by then.»</div></article>
<div class="css-9p"><div><a href="/1">Ten quiet beaches that nobody will tell you of</a></div><div><a href="/2">Lighthouse for sale, with a boat and a very good view</a></div><div><a href="/4">Why the gulls have left the old pier this year</a></div><div>Get our letter</div><div><a href="/3">Sign up</a></div></div>
<div>All rights reserved.</div></body></html>
=====
<table><tr><td><a href="a">Index</a><td><a href="b">Maps</a><td><a href="c">Links</a></table>
<p>Best seen in a wide window.<p><a href="v">Guest book</a>
<h2>«The old salt road»</h2><p>«Salt was carried over the pass from the springs to the lake on the backs of mules, forty pounds on each side.»
<p>«The road is still there, under grass, and can be walked in two days by anyone with good boots and a little patience.»
<p>«It passes <a href="h">the hut of the muleteers</a>, <a href="s">a cold spring</a> and the ruins of <a href="k">the upper chapel</a>.»
<table><tr><td>«Day one»<td>«Springs to the pass»<tr><td>«Day two»<td>«Pass to the lake»</table>
<p>«Water is found at both huts, but no food, so carry what you need from the valley and take your waste back down.»
<p><a href="a">Back to the index</a><p>Last changed in May.
=====
<div><span><a href="/">Shop</a></span> <span><a href="/h">Help</a></span></div><div>Free delivery this week only.</div><div><a href="/d">See deals</a></div>
<div><h1>«How to care for a wool coat»</h1><p>«Brush it with <a href="/b">a brush of soft horse hair</a> after <a href="/e">each and every wear</a>, always in the same direction, and let it hang for a day before you put it back among the others.»</p>
<h2>«Washing»</h2><p>«Wash it by hand in cold water with a mild soap, press the water out between two towels, and never wring it.»</p>
<ol><li>«Fill the tub»</li><li>«Add the soap»</li><li>«Lay the coat in and wait»</li></ol>
<h2>«Storing»</h2><p>«Keep it in a bag of cotton with a piece of cedar wood, far from the heater and out of the sun, until autumn comes.»</p></div>
<div><a href="/c1">Wool coats</a></div><div>From 90 coins</div><div><a href="/c2">Wool hats</a></div><div>From 20 coins</div><div><a href="/t">Terms of sale</a></div>
=====
<div class="x1"><a href="/f">All about bread, cake and ovens, from A to Z</a></div><div class="x1"><a href="/r">Rules</a></div><div class="x2">You are not logged in.</div><div class="x1"><a href="/j">Join</a></div>
<main class="x3"><h1>«Why bread dough needs rest»</h1><div>«Flour takes up water slowly, and the strands that hold the loaf together grow on their own while nobody touches the bowl.»</div>
<div>«Twenty minutes are enough for white flour. Whole grain wants an hour, because the bran drinks first and gives little back.»</div>
<div>«Try both.»</div><div>«You will feel the difference in your hands long before you taste it, since rested dough stretches where the other one tears.»</div></main>
<div class="x4"><a href="/s">Share</a></div><div class="x4">12 likes</div><div class="x4"><a href="/p">Report</a></div><div class="x2">Hosted by friends of bread.</div>
=====
<div><a href="/en">English</a> <a href="/fr">French</a> <a href="/ge">German</a> <a href="/sp">Spanish</a> <a href="/du">Dutch</a> <a href="/da">Danish</a> <a href="/po">Polish</a> <a href="/cz">Czech</a> <a href="/gr">Greek</a> <a href="/ir">Irish</a> <a href="/we">Welsh</a></div><div>Site under repair until Friday.</div><div><a href="/m">More on this</a></div>
<h1>«A lake that comes and goes»</h1><p>«In wet years the meadow below the village turns into a lake within a single night, and the farmers row to their barns.»</p>
<p>«The water rises through holes in the chalk, not from the brook, which is why it is clear and cold and holds no fish at all.»</p>
<blockquote>«We never sold the boats.»</blockquote>
<p>«By the end of June it has gone again, and the hay that grows on its bed is said to be the best of the whole county.»</p>
<div><a href="/o">Older</a></div><div>Page 3 of 40</div><div><a href="/n">Newer</a></div><div>Printed on old paper.</div><div><a href="/i">Imprint</a></div>
=====
<p>«The mill stood by the river for two hundred years and ground the corn of nine villages until the flood took its wheel.»
=====
<h1>«Keys lost by the pond are back»</h1><p>«They were found under the bench by the pond and can be picked up at the town hall on any weekday before noon.»</p>
=====
<p>«Dear all,»<p>«the choir meets on Monday instead of Tuesday, since the hall is being painted and the smell would ruin our high notes.»<p>«Bring a scarf.»<p>«Yours, Ada»
=====
<table><tr><td><a href="/">Start</a><td>«The well in the yard is ninety feet deep and was dug by two brothers in a single dry summer, as the stone on its rim tells.»</table>
=====
<p><a href="/">Start</a></p><p>«Our cat has come home on her own after three weeks, thin and proud, and sleeps on the oven as if she had never left it.»</p>
=====
<h2>«What to bring to the moor walk»</h2><ul><li>«A map»<li>«Dry socks»<li>«Tea»</ul><p>«Dogs are welcome if they stay on the lead, as the birds that nest in the heath fly up at the least noise.»</p>
=====
<div><a href="/">Passes</a></div><div>Call us in winter.</div><article><h1>«Snow on the pass»</h1><p><a href="/ada">Ada Berg</a></p><p>«Take chains.»</p><p><a href="/m">Map</a></p>
<p>«The road is open from six to six.»</p><p><a href="/w">Weather</a></p><p>«Drive slowly.»</p></article><div><a href="/p">Prices</a></div><div>Run by the valley.</div>
=====
<main><h2>«Two songs for the harvest»</h2><div><a href="/t">Tom Reed</a></div><div>«The first is slow.»</div><div><a href="/s1">Listen</a></div><div>«The second is for dancing and has no end.»</div>
<div><a href="/s2">Listen</a></div><div>«Both are old.»</div></main><div>Songs are free to sing.</div><div><a href="/b">Band</a></div>
"""
