"""Common stop words for several languages. They are frequent in prose but rare in menus and lists."""

ENGLISH = """
    a about after all also an and any are as at be because been but by can could did do does for from had has
    have he her his how i if in into is it its may more most no not of on one only or other our out over she so
    some such than that the their them then there these they this those to up was we were what when which while
    who will with would you your
"""

FRENCH = """
    à au aussi aux avec avoir ce ces cette comme dans de des donc dont du elle elles en entre est et été être il
    ils je la le les leur lui mais même ne nous on ont ou où par pas plus pour quand que qui sa sans se ses si son
    sont sous sur tout très un une vous y
"""

GERMAN = """
    aber als am an auch auf aus bei bis das dass dem den der des die diese doch durch ein eine einem einen einer
    er es für haben hat ich ihr im in ist kann man mit nach nicht noch nur oder sein sich sie sind so über um und
    vom von vor war wenn werden wie wir wird wurde zu zum zur
"""

SPANISH = """
    a al como con cuando de del desde donde el él ella en entre era es esta está este fue ha han hasta hay la las
    le lo los más me muy no nos o para pero por porque que se ser si sin sobre son su sus también todo un una y ya
"""

STOP_WORDS = frozenset(f"{ENGLISH} {FRENCH} {GERMAN} {SPANISH}".split())
