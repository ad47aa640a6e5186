from homefeed.cli import main

main()
