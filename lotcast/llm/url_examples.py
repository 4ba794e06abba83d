"""Seed dataset of labelled URLs, for corpora without their own URL labels.

The names below are synthetic and were written and labelled by hand. Each is used as both a hostname and a path, under
reserved example domains. Many benign names are hard negatives that share a word with a blocked name, which forces the
model to learn from context.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCKED_NAMES = {
    "gambling": """
        online-casino casino-bonus live-casino-games best-casinos crypto-casino no-deposit-bonus free-spins poker-rooms
        play-poker-for-money pokerstakes sports-betting betting-tips best-betting-odds free-bets place-your-bets
        mega-slots slots-online free-slot-machines jackpot-winner win-the-jackpot roulette-system live-roulette
        blackjack-for-cash lottery-winner lucky-lotto-numbers gambling-sites bookmaker-bonus casino poker
        betting roulette blackjack jackpot gambling sportsbook bingo-for-cash wager-and-win baccarat-tables
    """,
    "pornography": """
        free-porn porn-videos porntube hardcore-porn xxx-movies xxx-clips hot-xxx sex-cams live-sexcam sex-chat
        sexy-girls adult-videos adult-cams adult-dating-hookup local-hookups escort-girls vip-escorts escort-service
        erotic-massage erotic-clips nude-pics nude-celebs naked-girls fetish-tube milf-videos camgirls-live porn xxx
        escorts nudes erotic fetish hentai leaked-nudes stripcams
    """,
    "spam": """
        cheap-viagra buy-viagra-online generic-cialis cheap-cialis-pills diet-pills pills-no-prescription buy-steroids
        male-enhancement replica-watches replica-handbags cheap-replica-rolex fake-designer-bags payday-loans
        instant-payday-cash loans-no-credit-check get-rich-quick make-money-fast easy-money-online double-your-bitcoin
        buy-followers buy-backlinks cheap-seo-backlinks linkfarm bulk-email-spam buy-essays-cheap miracle-weight-loss
        viagra viagra-prices cialis cialis-reviews levitra payday payday-lenders backlinks luxury-replica-watches
        watch-replica-store earn-cash-fast
    """,
    "advertising": """
        adserver adserver/banner ads/click ads/popunder banner-ads popup-ads popunder-network click-tracker
        ad-tracker/pixel tracking-pixel ad-tracking/click affiliate-click affiliate-redirect clickbait paid-clicks
        adclick/redirect ad-exchange/impression
    """,
    "piracy and fraud": """
        warez-download free-warez movie-torrents torrent-download keygen serial-keygen cracked-games cracked-software
        free-full-movies-hd nulled-themes pirate-streams phishing-kit verify-your-account-now account-suspended-login
        free-iphone-giveaway crypto-giveaway claim-your-prize you-have-won free-gift-cards stolen-cards-cvv fake-ids
        malware-builder hack-any-account warez warez-board warez-archive torrents nulled counterfeit-banknotes
    """,
}

BENIGN_NAMES = {
    "look-alikes": """
        read-replica replica-sets dna-replication replicated-storage replicating-results museum-replicas bug-tracker
        habit-tracker fitness-tracker budget-tracker flight-tracker order-tracking time-tracking shipment-tracking
        eye-tracking-study wildlife-tracking adult-literacy adult-learning adult-social-care young-adult-fiction
        adulthood adult-swimming-lessons alphabet-soup greek-alphabet lemon-sorbets sherbets diabetes-care better-sleep
        vetting-process time-slots memory-slots appointment-slots middlesex-county sussex-university essex-library
        sextant-navigation downloads roads-and-bridges threads uploads beads-and-yarn popup-books popup-restaurant
        banner-printing affiliated-hospitals alumni-affiliates oil-spills caterpillars pillows cheap-flights
        cheap-family-meals specialist-clinic socialism-history asteroids cracked-screen-repair cracked-pepper
        torrential-rain escorted-tours denuded-hills spam-filter-setup spot-phishing-emails malware-analysis
        free-software free-museum-days money-advice student-loans nobel-prize award-winners girls-football cycling-clubs
        live-music board-games video-lectures movie-reviews my-account/settings login/help click-and-collect buy-tickets
    """,
    "offers": """
        cheap-rail-fares cheap-textbooks cheap-eats cheap-camping cheap-insurance cheap-days-out cheap-furniture
        free-clipart free-parking free-ebooks free-trade free-school-meals gluten-free free-speech free-wifi
        olympic-games word-games puzzle-games card-games games-for-children saving-money history-of-money money-matters
        online-dictionary apply-online best-practices best-novels live-scores fast-food fast-sorting easy-dinners
        buy-a-home driver-download gift-ideas hot-springs delivery-slots booking-slots expansion-slots credit-union
    """,
    "everyday": """
        daily-news morning-herald science-journal city-library national-archives art-gallery state-university
        community-college primary-school research-papers world-history health-clinic childrens-hospital garden-design
        kitchen-recipes travel-guide weather-forecast street-maps classical-music theatre-programme book-reviews
        poetry-corner sports-results hiking-trails user-forum wiki/main-page docs/getting-started user-manual
        customer-support source-code open-data city-council public-transport renewable-energy nature-reserve
        family-photos farmers-market online-banking law-review online-courses about-us contact privacy-policy
        blog/2021/03 page/12 article/4711 index.html en/home de/impressum fr/actualites es/noticias products/chairs
        api/v2/reference careers events/calendar search faq sql-tutorial release-notes post-office teaching-resources
        planets-and-comets pets-and-vets street-markets data-sets magnets woollen-blankets spreadsheets railroads
        rivers-and-fountains captains-log whale-watching stargazing weaving-and-spinning woodworking sailing-school
        artists-in-residence scientists journalists-handbook checklists insects volcanoes glaciers rainforests
        algebra geometry statistics philosophy linguistics architecture photography ceramics orchestras festivals
        annual-reports press-releases meeting-minutes terms-of-use accessibility newsletter donations volunteering
        admissions scholarships timetables opening-hours directions recycling housing pensions immigration vaccines
        compilers databases networking operating-systems spreadsheets/formulas typography translations downloads/linux
        soups-and-stews desserts breakfast-ideas wedding-flowers home-repairs plumbing car-maintenance bicycle-parts
    """,
}

_DOMAINS = ("example", "test", "example.com", "example.net", "example.org")
_SUBDOMAINS = ("", "", "www.", "m.", "blog.", "shop.")
_PATH_SUFFIXES = ("", "", "/", ".html", ".php")


def create_seed_url_labels(spark: SparkSession, seed: int = 42) -> DataFrame:
    """Create a DataFrame with ``url`` and ``blocked`` columns from :func:`generate_labelled_urls`."""
    return spark.createDataFrame(pa.Table.from_pylist(generate_labelled_urls(seed)))


def generate_labelled_urls(seed: int) -> list[dict]:
    """Generate four labelled URLs per name: two using it as the host (with and without hyphens) and two as the path.

    The rest of each URL is filled with a random word that carries no label information. URLs made only of random words
    are labelled benign, like most of the web, so the model learns to allow URLs by default.
    """
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(
            rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 3))
        )

    def make_url(site: str, path: str) -> str:
        host = (
            f"{rng.choice(_SUBDOMAINS)}{site.replace('/', '.')}.{rng.choice(_DOMAINS)}"
        )
        return f"https://{host}/{path}{rng.choice(_PATH_SUFFIXES) if path else ''}"

    def make_variants(name: str) -> list[str]:
        return [
            make_url(name, ""),
            make_url(name.replace("-", ""), make_word()),
            make_url(make_word(), name),
            make_url(make_word(), name),
        ]

    blocked_names, benign_names = (
        " ".join(groups.values()).split() for groups in (BLOCKED_NAMES, BENIGN_NAMES)
    )
    benign_names += [f"{make_word()}-{make_word()}" for _ in blocked_names]
    labelled = ((True, blocked_names), (False, benign_names))
    return [
        {"url": url, "blocked": label}
        for label, names in labelled
        for name in names
        for url in make_variants(name)
    ]
