"""Precomputed fingerprints of long public licences, stored in place of their full texts.

Rows are generated from the published texts by `licences.compute_fingerprints`. Each holds the SPDX
identifier and the prefix, length and digest of the canonical text. Additional rows for a licence
omit its "how to apply" appendix. The BSD entry is the original version, which names a university.
"""

LONG_TEXTS = (
    (
        "Apache-2.0",
        "apachelicens",
        8267,
        "4426a547b4264070f686c0df9978fb807565f4df7c5d752101e55e4b893dfee4",
    ),
    (
        "Apache-2.0",
        "apachelicens",
        7422,
        "2c46a310bf49ee6562249dce3315af02734b9487d52d8267c3644481cc0a67c7",
    ),
    (
        "Apache-2.0",
        "apachelicens",
        7399,
        "3c92e0d9aadf6dbbba1930bdd4f64bb8ee07a789e4bb599df0222876ecc7fcd8",
    ),
    (
        "Artistic-1.0-Perl",
        "theartisticl",
        4836,
        "e87cf48f8040b683df8b8b98961958631fd6508b0781da2fa5b56671df7b5301",
    ),
    (
        "BSD-3-Clause",
        "redistributi",
        1145,
        "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567",
    ),
    (
        "CC0-1.0",
        "creativecomm",
        5564,
        "985946756731d3cc669d63febcdf02b8dd049d92d16f0e70af6888f66093641d",
    ),
    (
        "GFDL-1.2-only",
        "gnufreedocum",
        16236,
        "be3dd13aa918dd81dfa1a8a74ee2cb7487c8edf095c143470faa7d4fdcff344e",
    ),
    (
        "GFDL-1.3-only",
        "gnufreedocum",
        18248,
        "0c6249fab76a1782c819249ed5677f8086c66529253cdf2bceb12c99ed0d0043",
    ),
    (
        "GPL-1.0-only",
        "gnugeneralpu",
        9647,
        "90dd9ee0954a60a893672baacd63ddf40159c0223a46ffb3a4ed2c5725990950",
    ),
    (
        "GPL-1.0-only",
        "gnugeneralpu",
        7751,
        "43a2aede284c1490d2525de198f986a7a7048c28b67de3f56e8cad940e53a245",
    ),
    (
        "GPL-2.0-only",
        "gnugeneralpu",
        14090,
        "df4daaeadc4ebd857d93e35b425b1d0ed60128c7505cab43fd3cc2cd0f8a968e",
    ),
    (
        "GPL-2.0-only",
        "gnugeneralpu",
        11955,
        "fd809f3a3e138e7517a795941a4f995db4c78ed173fb4694c31b0c4a731ed2ef",
    ),
    (
        "GPL-3.0-only",
        "gnugeneralpu",
        27631,
        "b327dc611fd22803bd996d54557806f3394074e4017c436e8aa61615f1c12b11",
    ),
    (
        "GPL-3.0-only",
        "gnugeneralpu",
        25664,
        "a0566689fa9fd92d0310c82f6a7eb940f5548e9fa6b7fe5adca8e526ac9ff6b7",
    ),
    (
        "LGPL-2.0-only",
        "gnulibraryge",
        19891,
        "a8c68c146edace0ba39a1cfd62a515dec3b6e4463c506896efd50c0f2c513510",
    ),
    (
        "LGPL-2.0-only",
        "gnulibraryge",
        18375,
        "8c4c8e6b295f20556cc0d2ba4e2515eaeb128a58a932bcbe2a6ba36cbbdfcdb2",
    ),
    (
        "LGPL-2.1-only",
        "gnulessergen",
        20774,
        "ee9b76cea32c902fd70e3018c492245e78f05227ed5745dc8adecb658d5e792f",
    ),
    (
        "LGPL-2.1-only",
        "gnulessergen",
        19260,
        "b5b7f0e53b5d0cb31166db6eec298f0b28e1ec7da63eea32aec6d5e74df8b516",
    ),
    (
        "LGPL-3.0-only",
        "gnulessergen",
        5854,
        "a8afee8633f22eb88d21e147d6d7a9211fd052364f78a1714bb6b148c385e4a4",
    ),
    (
        "MPL-1.1",
        "mozillapubli",
        18586,
        "e80c558991557a73d04ec62b341e2c8d070425717038e4fddce78ae201db25be",
    ),
    (
        "MPL-2.0",
        "mozillapubli",
        11884,
        "16d366056cbe43e85d04917d36a320a7ba5e98b6aa27dd4495b8d4d8848cbbcc",
    ),
)
