"""Names and sentences of less common licenses, and other word orders of common ones.

Each entry is (label, words, keywords parted by "|"). In names, L stands for
"license" in both spellings and V for an optional "version" or "v".
"""

from __future__ import annotations

OTHER_NAMES = [
    ("0bsd", "0bsd|(?:zero clause|0 clause) bsd(?: L)?|bsd (?:zero|0) clause(?: L)?", "0bsd|bsd"),
    ("bsd-2-clause", "(?:2|two) clause bsd(?: L)?", "clause"),
    ("bsd-3-clause", "(?:3|three) clause bsd(?: L)?", "clause"),
    ("bsd-4-clause", "(?:4|four) clause bsd(?: L)?|bsd 4 clause(?: L)?|original bsd L", "bsd"),
    ("mit-0", "mit 0|mit no attribution(?: L)?", "mit"),
    ("mit", "L mit", "licen"),
    ("apache-1.1", "apache(?: software)? L V1 1", "apache"),
    ("apache-2", "asl V2(?: 0)?", "asl"),
    ("gpl-1", "(?:gnu )?(?:gpl|general public L) ?V1(?: 0)?", "gpl|general"),
    ("gpl-2", "V2 of the gnu general public L", "general"),
    ("gpl-3", "V3 of the gnu general public L", "general"),
    ("lgpl-2.1", "V2 1 of the gnu lesser general public L", "lesser"),
    ("lgpl-3", "V3 of the gnu lesser general public L", "lesser"),
    ("lgpl-2", "gnu library general public L(?: V2(?: 0)?)?", "gnu"),
    ("lgpl", "gnu lgpl|gnu lesser general public L|lgpl L", "lgpl|lesser"),
    ("agpl-3", "V3 of the gnu affero general public L", "affero"),
    ("agpl", "gnu agpl|gnu affero general public L|agpl L", "agpl|affero"),
    ("mpl-1.0", "(?:mpl|mozilla public L) V1 0", "mpl|mozilla"),
    ("mpl", "mozilla public L", "mozilla"),
    ("epl", "eclipse public L", "eclipse"),
    ("edl-1", "eclipse distribution L(?: V1(?: 0)?)?", "eclipse"),
    ("ms-pl", "ms pl|microsoft public L", "ms|microsoft"),
    ("ms-rl", "ms rl|microsoft reciprocal L", "ms|microsoft"),
    ("sspl-1", "sspl(?: V1(?: 0)?)?|server side public L(?: V1(?: 0)?)?", "sspl|licen"),
    ("busl-1.1", "busl(?: 1 1)?|business source L(?: V1 1)?", "busl|licen"),
    ("elastic-2", "elastic L(?: V2(?: 0)?)?|elastic 2 0", "elastic"),
    ("afl-3", "(?:afl|academic free L) V3(?: 0)?", "afl|academic"),
    ("afl", "academic free L", "academic"),
    ("osl-3", "(?:osl|open software L) V3(?: 0)?", "osl|licen"),
    ("w3c", "w3c(?: software(?: notice and| and document)?)? L", "w3c"),
    ("ncsa", "(?:university of illinois )?ncsa(?: open source)? L", "ncsa"),
    ("upl-1", "upl 1 0|universal permissive L(?: V1(?: 0)?)?", "upl|permissive"),
    ("cpl-1", "cpl 1 0|common public L(?: V1(?: 0)?)?", "cpl|common"),
    ("cpal-1", "cpal(?: 1 0)?|common public attribution L(?: V1(?: 0)?)?", "cpal|common"),
    ("ipl-1", "ibm public L(?: V1(?: 0)?)?", "ibm"),
    ("apsl-2", "apsl(?: 2 0)?|apple public source L(?: V2(?: 0)?)?", "apsl|apple"),
    ("qpl-1", "q public L(?: V1(?: 0)?)?|qpl 1 0", "public|qpl"),
    ("npl-1.1", "netscape public L(?: V1(?: [01])?)?", "netscape"),
    ("spl-1", "sun public L(?: V1(?: 0)?)?", "licen"),
    ("sissl", "sissl|sun industry standards source L", "sissl|licen"),
    ("rpl-1.5", "reciprocal public L(?: V1 5)?|rpl 1 5", "reciprocal|rpl"),
    ("lppl", "lppl(?: V1 3[ac]?)?|latex project public L", "lppl|latex"),
    ("zpl-2.1", "zope public L(?: V2 [01])?|zpl 2 1", "zope|zpl"),
    ("zend-2", "zend(?: engine)? L|zend 2 0", "zend"),
    ("sleepycat", "sleepycat L", "sleepycat"),
    ("openldap", "openldap public L|oldap 2 8", "openldap|oldap"),
    ("ecl-2", "ecl 2 0|educational community L(?: V2(?: 0)?)?", "ecl|educational"),
    ("efl-2", "eiffel forum L(?: V2(?: 0)?)?|efl 2 0", "eiffel|efl"),
    ("cecill-b", "cecill b", "cecill"),
    ("cecill-c", "cecill c", "cecill"),
    ("cecill", "cecill(?: L| V2(?: [01])?)?", "cecill"),
    ("mulan-2", "mulan psl V2|mulanpsl 2 0|mulan permissive software L(?: V2)?", "mulan"),
    ("blueoak-1", "blue oak model L|blueoak 1 0 0", "oak|blueoak"),
    ("beerware", "beerware|beer ware L", "beer"),
    ("hpnd", "hpnd|historical permission notice and disclaimer", "hpnd|disclaimer"),
    ("ijg", "independent jpeg group L|ijg L", "jpeg|ijg"),
    ("freetype", "freetype(?: project)? L", "freetype"),
    ("libpng", "(?:libpng|png reference library) L", "libpng|png"),
    ("curl", "curl L", "curl"),
    ("imagemagick", "imagemagick L", "imagemagick"),
    ("icu", "icu L", "icu"),
    ("unicode", "unicode L(?: V3)?|unicode dfs 201[56]", "unicode"),
    ("ntp", "ntp L", "ntp"),
    ("json", "json L", "json"),
    ("vim", "vim L", "vim"),
    ("info-zip", "info zip L", "zip"),
    ("fair", "fair L", "licen"),
    ("xfree86", "xfree86 L(?: V1 1)?", "xfree86"),
    ("aladdin", "aladdin free public L", "aladdin"),
    ("nasa-1.3", "nasa open source agreement(?: V1 3)?|nasa 1 3", "nasa"),
    ("artistic-1", "artistic L V1(?: 0)?|artistic 1 0", "artistic"),
    ("artistic-2", "artistic 2 0", "artistic"),
    ("perl", "same terms as perl(?: itself)?", "perl"),
    ("boost", "bsl 1 0|boost L", "bsl|boost"),
    ("python", "psf 2 0|python L", "psf|python"),
    ("unlicense", "unlicen[sc]e", "unlicen"),
    ("ofl", "ofl 1 1", "ofl"),
    ("cern-ohl", "cern ohl(?: [spw])?(?: 2 0)?|cern open hardware licen[sc]e", "cern"),
    ("tapr-ohl", "tapr open hardware L", "tapr"),
    ("solderpad", "solderpad hardware L", "solderpad"),
    ("cdla-permissive", "cdla permissive(?: [12] 0)?|community data L agreement permissive", "cdla|licen"),
    ("cdla-sharing", "cdla sharing(?: 1 0)?|community data L agreement sharing", "cdla|licen"),
    ("openrail", "(?:bigscience |creativeml )?openrail(?: m)?(?: L)?|bigscience rail L|creativeml open rail m", "bigscience|creativeml|openrail"),
    ("llama", "llama (?:[0-9] )?(?:[0-9] )?community L", "llama"),
    ("commons-clause", "commons clause", "commons"),
    ("polyform", "polyform (?:noncommercial|small business|shield|strict|perimeter|free trial|internal use)(?: L)?", "polyform"),
    ("fsl-1.1", "functional source L(?: V1 1)?|fsl 1 1", "functional|fsl"),
    ("confluent", "confluent community L", "confluent"),
    ("rsal", "redis source available L|rsalv2", "redis|rsal"),
    ("timescale", "timescale L", "timescale"),
    ("hippocratic", "hippocratic L", "hippocratic"),
    ("parity", "parity public L", "parity"),
    ("prosperity", "prosperity public L", "prosperity"),
    ("anti-996", "anti 996 L", "996"),
    ("free-art", "free art L|L art libre", "licen"),
    ("etalab-2", "etalab open L|licence ouverte(?: V2(?: 0)?)?|etalab 2 0", "etalab|ouverte"),
    ("dl-de-by-2", "dl de by 2 0|datenlizenz deutschland namensnennung(?: 2 0)?", "dl|datenlizenz"),
    ("dl-de-zero-2", "dl de zero 2 0|datenlizenz deutschland zero(?: 2 0)?", "dl|datenlizenz"),
    ("nlod", "nlod|norwegian L for open government data", "nlod|norwegian"),
    ("open-publication", "open publication L", "publication"),
    ("open-gaming", "open gam(?:e|ing) L", "gam"),
    ("public-domain-mark", "public domain mark(?: 1 0)?", "domain"),
    ("public-domain", "public domain (?:work|software|image|text)", "domain"),
]
OTHER_SENTENCES = [
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software", "hereby"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display", "advertising"),
    ("bsd-2-clause", "redistributions in binary form must reproduce the above copyright notice", "redistributions"),
    ("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free", "hereby"),
    ("gpl-3", "the gnu general public L is a free copyleft L for software and other kinds of works", "copyleft"),
    ("agpl-3", "if you modify the program your modified version must prominently offer all users interacting with it remotely", "prominently"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public", "eclipse"),
    ("ms-pl", "if you bring a patent claim against any contributor over patents", "patent"),
    ("sspl-1", "if you make the functionality of the program or a modified version available to third parties as a service", "functionality"),
    ("busl-1.1", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use", "licensor"),
    ("elastic-2", "you may not provide the software to third parties as a hosted or managed service", "hosted"),
    ("beerware", "if we meet some day and you think this stuff is worth it you can buy me a beer", "beer"),
    ("json", "the software shall be used for good not evil", "evil"),
    ("ijg", "this software is based in part on the work of the independent jpeg group", "jpeg"),
    ("freetype", "portions of this software are copyright .{1,40}? the freetype project", "freetype"),
    ("ofl", "the fonts including any derivative works can be bundled embedded redistributed", "fonts"),
    ("zlib", "altered source versions must be plainly marked as such", "altered"),
    ("wtfpl", "you just do what the fuck you want to", "fuck"),
    ("commons-clause", "the grant of rights under the L will not include and the L does not grant to you the right to sell the software", "grant"),
    ("gfdl", "with no invariant sections no front cover texts and no back cover texts", "invariant"),
    ("ogl", "contains public sector information licen[sc]ed under the open government", "sector"),
    ("odbl", "any rights in individual contents of the database are licen[sc]ed under", "database"),
    ("cc0", "to the extent possible under law .{1,80}? has waived all copyright", "waived"),
    ("proprietary", "for internal use only do not distribute", "internal"),
    ("proprietary", "this (?:software|document|material) is the confidential and proprietary information of", "confidential"),
    ("proprietary", "you may not copy modify distribute sell or lease any part", "lease"),
]
