from linkrank.cli import main

main()
