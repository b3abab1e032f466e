"""Keywords and prefixes that the secret scanner uses to extract features from candidates."""

# Keywords that indicate a credential.
CREDENTIAL_WORDS = """
apikey auth authorization bearer credential credentials key pass passphrase passwd password pwd
secret token
""".split()

# The subset that indicates a user-chosen credential, which may be short or made of ordinary words.
PASSWORD_WORDS = "pass passphrase passwd password pwd".split()

# Keywords that precede random-looking strings that are not secrets.
NON_SECRET_WORDS = """
build checksum commit digest etag example fingerprint hash id image integrity md order public
reference revision sha uuid version
""".split()

# Publicly documented prefixes of provider-issued keys and tokens.
ISSUER_PREFIXES = """
AIza AKIA ASIA SG. eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ sk- sk_live_ xoxb-
xoxp-
""".split()

# Common words in placeholder values.
PLACEHOLDER_WORDS = """
change changeme dummy enter example fake false here insert none null placeholder redacted replace
sample test todo true your
""".split()

# Common words in identifiers and paths.
IDENTIFIER_WORDS = """
abstract access account add admin and api app application array base buffer builder cache call check
class client code common config connection content context controller count create current data
database date default delete dev document element env environ environment error event exception
factory field file filter find for format from function get group handler header home http index
input instance internal item lib list load local log main manager map max message method model
module name new node number object option output page parse path private process production project
provider query read request required resource response result server service session set settings
size source src start state static status storage store stream string system table text the time
type update url user util value version view with write
""".split()

DICTIONARY = sorted(
    {*CREDENTIAL_WORDS, *NON_SECRET_WORDS, *PLACEHOLDER_WORDS, *IDENTIFIER_WORDS}
)
