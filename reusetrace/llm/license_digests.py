"""Precomputed digests of the official texts of public licences that are too long to inline."""

# Licence ID, prefix, length and digest, as returned by ``licenses.wording_digests``. A licence with
# an appendix is also listed without it and, if it has a preamble, without the text preceding that.
_FIELDS = """
Apache-2.0 apachelicenseversion20ja 8273
    f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2
Apache-2.0 apachelicenseversion20ja 7428
    e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa
Artistic-1.0-Perl theartisticlicensepreamb 4832
    e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c
BSD-3-Clause redistributionanduseinso 1145
    6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567
CC0-1.0 creativecommonslegalcode 5606
    b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a
GFDL-1.2 gnufreedocumentationlice 16257
    3d074c6c8e2f369d3f76adca4b955ded488a039b8448ffbd9778b39fc723eab7
GFDL-1.3 gnufreedocumentationlice 18272
    9c5a14797ad700db9a0dcd430a89033e09dc625543647c65871614f970a2a8d3
GPL-1.0 gnugeneralpubliclicensev 9679
    16e91b3c19b3e9e825d57834c75d5ebcbf7cf0fa05dc2697ef1e904212c0c644
GPL-1.0 gnugeneralpubliclicensev 7755
    a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b
GPL-1.0 preamblethelicenseagreem 7572
    ecc10314beaee521dc0fbb821d065346f843eae307fd9a439d6295e2712495a2
GPL-2.0 gnugeneralpubliclicensev 14120
    7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68
GPL-2.0 gnugeneralpubliclicensev 11957
    f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017
GPL-2.0 preamblethelicensesformo 11774
    f6c64d2147f328b6bf6fcde7b9c1e72723d46e048bc725478e537db4f5d96c83
GPL-3.0 gnugeneralpubliclicensev 27680
    4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1
GPL-3.0 gnugeneralpubliclicensev 25685
    7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903
GPL-3.0 preamblethegnugeneralpub 25546
    4edd3315e263cfd47dbf8763f2b6713d2fb80e098ed84f0aa0f96bff16235307
LGPL-2.0 gnulibrarygeneralpublicl 19897
    5428ef1d5d85c5a8ef03377ec089a724ab103ab5d423ae73c67300ef6a93e6af
LGPL-2.0 gnulibrarygeneralpublicl 18379
    8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674
LGPL-2.0 preamblethelicensesformo 18091
    9eaa1c0faa64e5754c820a340b6e71f10742bc2a07a2eefdb3fcccfe89387e40
LGPL-2.1 gnulessergeneralpublicli 20782
    d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c
LGPL-2.1 gnulessergeneralpublicli 19266
    0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9
LGPL-2.1 preamblethelicensesformo 18944
    abf68c631c704dc73b0c741bbfda5caaab5120cc6bcafed61a9354304966d8c7
LGPL-3.0 gnulessergeneralpublicli 5854
    a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98
MPL-1.1 mozillapubliclicensevers 18647
    c202efd34f0ebad544d7f6488dd4d2419fb80f218fc3004e2f80f2976442138c
MPL-2.0 mozillapubliclicensevers 11894
    e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363
""".split()

LONG_WORDINGS = [
    tuple(_FIELDS[start : start + 4]) for start in range(0, len(_FIELDS), 4)
]
