import pytest
from hypothesis import given
from hypothesis import strategies as st

from citelake.functions.stemming import stem

# word:stem pairs from the algorithm's reference samples, plus cases derived by hand from its rules.
STEMS = """
    consign:consign consigned:consign consigning:consign consignment:consign consisted:consist
    consistency:consist consistent:consist consistently:consist consists:consist consolation:consol
    consolations:consol consolatory:consolatori console:consol consoled:consol consolidate:consolid
    consolidating:consolid consolingly:consol consonant:conson conspicuous:conspicu conspicuously:conspicu
    conspiracy:conspiraci conspirator:conspir conspire:conspir constable:constabl constance:constanc
    constancy:constanc constant:constant knackeries:knackeri knaves:knave knavish:knavish kneaded:knead
    knee:knee kneeling:kneel knees:knee knell:knell knightly:knight knitted:knit knitting:knit knives:knive
    knocker:knocker ties:tie cries:cri gas:gas this:this gaps:gap kiwis:kiwi caresses:caress luxuriated:luxuri
    hopping:hop hoping:hope cry:cri by:by say:say saying:say agreed:agre feed:feed falling:fall
    generously:generous generation:generat communism:communism arsenal:arsenal skies:sky dying:die news:news
    innings:inning proceeds:proceed proceeding:proceed relational:relat conditional:condit rational:ration
    digitizer:digit analogies:analog hopefulness:hope sensitivity:sensit sensibility:sensibl electrical:electr
    formative:format demonstrative:demonstr adoption:adopt opinion:opinion replacement:replac controlling:control
    agreement:agreement fluently:fluentli youth:youth yes:yes eyed:eye owed:owe bowing:bow sized:size
""".split()


@pytest.mark.parametrize("word, expected", [pair.split(":") for pair in STEMS])
def test_known_stems(word, expected):
    assert stem(word) == expected


@given(st.text("aeiouysdlngtü3", max_size=12))
def test_stem_is_never_longer_than_word_and_preserves_first_character(word):
    assert len(stem(word)) <= len(word)
    assert stem(word)[:1] == word[:1]
